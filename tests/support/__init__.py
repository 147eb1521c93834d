"""Test helpers: synthetic tables, result comparisons and brute-force reference implementations."""
