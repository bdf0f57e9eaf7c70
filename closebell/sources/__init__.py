"""Data sources: input tables and readers for catalog lines, feed rows and CSV bar files."""
