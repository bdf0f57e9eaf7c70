WITH extended AS MATERIALIZED (FROM $stored_bars UNION ALL FROM $append_new_bars)
SELECT 'initial' AS stage, * FROM $risk_adjusted_snapshot
UNION ALL
FROM (
    WITH historical_prices AS (FROM extended), ticker_ref AS $catalog_load
    SELECT 'loaded', * FROM $risk_adjusted_snapshot
    UNION ALL
    SELECT 'redefined', * FROM (
        WITH series AS (SELECT * REPLACE (close AS price) FROM $gbp_price_series),
        rules AS $established_rules,
        snapshot AS $newest_metrics
        FROM $snapshot_ratios
    )
)
