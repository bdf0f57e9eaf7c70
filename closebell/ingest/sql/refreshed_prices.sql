-- The price table after one run. Needs the relations that run_plan needs.
WITH plan AS $run_plan,
remaining AS (
    FROM $stored_bars
    WHERE ticker_full NOT IN (SELECT ticker_full FROM plan WHERE action IN ('invalidate', 'replace'))
)
FROM remaining
UNION ALL
(
    SELECT unnest(batch, recursive := true) FROM plan WHERE action <> 'invalidate'
    EXCEPT
    FROM remaining
)
