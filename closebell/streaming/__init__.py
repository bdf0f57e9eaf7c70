"""Structured Streaming jobs that read provider deliveries from the landing directory."""
