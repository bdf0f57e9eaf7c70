WITH ours AS $deduplicated_bars,
theirs AS (SELECT * EXCLUDE (trade_day, landed_at) FROM $latest_deliveries),
differing AS (FROM theirs EXCEPT FROM ours)
SELECT *, 'inserted' AS change FROM differing ANTI JOIN ours USING (ticker_full, date)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN ours USING (ticker_full, date)
UNION ALL
SELECT *, 'kept' FROM ours ANTI JOIN differing USING (ticker_full, date)
