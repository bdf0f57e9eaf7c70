"""Tests for the corpus operators, using brute-force references, exact round trips and held-out labels."""
