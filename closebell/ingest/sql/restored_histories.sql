-- The result of backup_round_trip, without the path, which differs from run to run.
SELECT *, count(*) OVER (PARTITION BY ticker_full) AS backup_rows
FROM $stored_bars SEMI JOIN (FROM $refresh_decisions WHERE action = 'invalidate') USING (ticker_full)
