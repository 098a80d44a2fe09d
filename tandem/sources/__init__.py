"""Reading the parties' tables and writing results."""
