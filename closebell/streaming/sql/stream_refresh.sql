WITH stored AS $stored_bars,
wanted AS (
    SELECT bar.* EXCLUDE (trade_day, landed_at)
    FROM $normalised_feed AS bar JOIN $missing_ranges USING (ticker_full)
    WHERE trade_day >= start_date AND trade_day < end_date
), restated AS (
    SELECT ticker_full FROM wanted WHERE dividends > 0
    INTERSECT
    SELECT ticker_full FROM stored
)
FROM (FROM stored UNION ALL (FROM wanted EXCEPT FROM stored)) WHERE ticker_full NOT IN (FROM restated)
UNION ALL
FROM $initial_load WHERE ticker_full IN (FROM restated)
