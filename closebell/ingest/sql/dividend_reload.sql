WITH run_flags AS (SELECT false AS rewrite_all, false AS skip_backup),
newly_archived AS (SELECT * EXCLUDE (saved_at) FROM $archived_bars LIMIT 0)
FROM $twice_refreshed_prices
