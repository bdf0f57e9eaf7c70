WITH series AS (FROM $matched_bars WHERE currency = 'GBP' OR rate IS NOT NULL),
rules AS (
    SELECT * REPLACE (NULL::DOUBLE AS price_before_history, 504 AS two_years, 756 AS three_years, true AS per_listing)
    FROM $established_rules
)
SELECT * FROM $newest_metrics
