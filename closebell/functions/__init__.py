"""Column expressions composed from Spark's built-in functions.

Each helper takes a column name, or any SQL expression, and returns a ``Column``. None of
them depends on the session's time zone or raises on a malformed value.
"""
