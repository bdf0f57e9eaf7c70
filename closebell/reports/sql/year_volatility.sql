-- The trailing-year volatility of each listing. Needs the relations that year_steps needs.
SELECT ticker_full, round(spread * 100 * 100) / 100 AS vol_1d, round(spread * sqrt(252) * 100 * 100) / 100 AS vol_1y
FROM (SELECT ticker_full, stddev_pop(log_return) AS spread FROM $year_steps GROUP BY ALL)
