WITH mentions AS (
    SELECT ticker_full, date, true AS is_bar FROM historical_prices
    UNION ALL
    SELECT ticker_full, NULL, false FROM ticker_ref WHERE ticker_full IS NOT NULL
)
SELECT ticker_full,
       count(*) FILTER (is_bar) AS bars,
       count(*) FILTER (NOT is_bar) AS catalog_rows,
       timezone('Europe/Paris', min(date))::DATE AS first_day,
       timezone('Europe/Paris', max(date))::DATE AS latest_day,
       DATE '2025-04-11' - latest_day AS days_behind,
       CASE WHEN catalog_rows = 0 THEN 'uncatalogued'
            WHEN latest_day IS NULL THEN 'empty'
            WHEN days_behind > 14 THEN 'stale'
            ELSE 'current' END AS status
FROM mentions
GROUP BY ticker_full
