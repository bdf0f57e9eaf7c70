WITH years AS (
    SELECT ticker_full, year(day)::INTEGER AS year, currency,
           arg_min(daily, day) AS opening, arg_max(daily, day) AS ending
    FROM $daily_returns AS daily
    GROUP BY ALL
), based AS (
    SELECT *, lag(ending, 1, opening) OVER (PARTITION BY ticker_full ORDER BY year) AS base FROM years
)
SELECT ticker_full, year, currency, base.day AS base_day, ending.day AS end_day,
       ending.price / base.price AS total_growth, ending.close / base.close AS local_growth,
       total_growth / local_growth AS fx_growth
FROM based
