"""Run planning: which date ranges to fetch and how to handle each response."""
