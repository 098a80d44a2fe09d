"""Structured Streaming versions of the jobs: same results, kept current as data arrives."""
