"""Test helpers: a pure-Python reference implementation of the queries and builders for small input tables."""
