WITH yesterday AS (
    WITH series AS $gbp_price_series,
    rules AS (SELECT * REPLACE (TIMESTAMP '2025-04-10' AS year_end) FROM $established_rules)
    FROM $newest_metrics
), today AS $refresh_and_export
SELECT *, CASE WHEN ticker NOT IN (SELECT ticker FROM yesterday) THEN 'inserted'
               WHEN ticker IN (SELECT ticker FROM (FROM today INTERSECT FROM yesterday)) THEN 'kept'
               ELSE 'updated' END AS change
FROM today
