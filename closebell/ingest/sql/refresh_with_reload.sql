WITH decisions AS MATERIALIZED $refresh_decisions,
replacements AS MATERIALIZED $replacement_bars,
actions AS (
    SELECT ticker_full,
           CASE WHEN action <> 'invalidate' THEN action
                WHEN ticker_full IN (SELECT ticker_full FROM replacements) THEN 'reload'
                ELSE 'keep' END AS action
    FROM decisions
), reloaded AS MATERIALIZED (
    FROM $incremental_refresh
    UNION ALL FROM replacements
    UNION ALL FROM $stored_bars SEMI JOIN (FROM actions WHERE action = 'keep') USING (ticker_full)
)
SELECT report.*, action, bars, (action = 'reload')::BIGINT AS new_audit_rows
FROM (WITH historical_prices AS (FROM reloaded), ticker_ref AS $catalog_load FROM $performance_snapshot) AS report
JOIN actions USING (ticker_full)
JOIN (SELECT ticker_full, count(*) AS bars FROM reloaded GROUP BY ticker_full) USING (ticker_full)
