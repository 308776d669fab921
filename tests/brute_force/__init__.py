"""Simple, unoptimized reference implementations of the jobs, in plain Python over lists of rows."""
