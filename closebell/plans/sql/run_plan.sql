-- One row per catalogued listing with its request, its batch as a list, and its action.
-- Needs the one-row relation run_flags, and newly_archived with the bars that earlier runs saved.
WITH requests AS (
    SELECT ranges.* FROM $missing_ranges AS ranges WHERE NOT (SELECT rewrite_all FROM run_flags)
    UNION ALL
    SELECT ranges.* FROM $full_reload_ranges AS ranges WHERE (SELECT rewrite_all FROM run_flags)
), saved AS (
    SELECT ticker_full, start_date, end_date, true AS is_archived FROM archive_batches
    UNION
    SELECT ticker_full, start_date, end_date, true FROM newly_archived
), answers AS (
    SELECT bar.* EXCLUDE (start_date, end_date)
    FROM (SELECT * EXCLUDE (saved_at) FROM $archived_bars UNION ALL FROM newly_archived) AS bar
    SEMI JOIN requests USING (ticker_full, start_date, end_date)
    UNION ALL
    SELECT bar.* EXCLUDE (trade_day, landed_at)
    FROM $normalised_feed AS bar
    JOIN (FROM requests ANTI JOIN saved USING (ticker_full, start_date, end_date)) USING (ticker_full)
    WHERE trade_day >= start_date AND trade_day < end_date
), facts AS (
    SELECT ticker_full, start_date, end_date, is_archived, batch,
           coalesce(len(batch), 0) AS batch_rows,
           coalesce(stored, 0) AS stored_rows,
           coalesce(paid > 0, false) AS has_dividend
    FROM (SELECT DISTINCT ticker_full FROM $catalog_load)
    LEFT JOIN requests USING (ticker_full)
    LEFT JOIN saved USING (ticker_full, start_date, end_date)
    LEFT JOIN (SELECT ticker_full, list(answers) AS batch, max(dividends) AS paid FROM answers GROUP BY ticker_full)
        USING (ticker_full)
    LEFT JOIN (SELECT ticker_full, count(*) AS stored FROM historical_prices GROUP BY ticker_full) USING (ticker_full)
)
SELECT ticker_full, start_date, end_date, batch_rows, stored_rows, has_dividend,
       CASE WHEN start_date IS NULL THEN 'skip'
            WHEN is_archived THEN 'replay'
            WHEN (SELECT rewrite_all AND skip_backup FROM run_flags) THEN 'replace'
            WHEN (has_dividend OR (SELECT rewrite_all FROM run_flags)) AND stored_rows > 0 THEN 'invalidate'
            ELSE 'append' END AS action,
       batch
FROM facts
