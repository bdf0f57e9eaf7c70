"""Jobs that write to the store: the daily refresh, backups, and repairs."""
