"""Jobs: each reads a party's tables from a root folder and returns a DataFrame."""
