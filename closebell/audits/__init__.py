"""Data quality checks for the stored bars, the catalog and the backups."""
