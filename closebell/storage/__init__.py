"""Storage layer: atomically updated Parquet tables, shared scratch space and databases."""
