WITH merged AS MATERIALIZED $upsert_revised_bars
FROM (WITH historical_prices AS (FROM merged) FROM $performance_snapshot)
