"""Test helpers: comparisons, brute-force reference implementations and synthetic tables."""
