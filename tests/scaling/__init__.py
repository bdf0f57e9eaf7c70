"""Tests for the memory usage, shuffle volume and output size of full-history jobs."""
