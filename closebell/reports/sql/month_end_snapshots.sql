WITH newest AS (
    SELECT last_day(date) AS as_of, *
    FROM $performance_history
    WHERE date < DATE '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, as_of ORDER BY dt DESC, ticker_full) = 1
), steps AS (
    SELECT as_of, ticker_full, price, lag(price) OVER (PARTITION BY as_of, ticker ORDER BY date, ticker_full) AS was
    FROM (SELECT DISTINCT as_of FROM newest)
    JOIN $gbp_price_series ON date BETWEEN as_of - INTERVAL 1 YEAR AND as_of::TIMESTAMP
), spreads AS (
    SELECT as_of, ticker_full, stddev_pop(if(price > 0 AND was > 0, ln(price / was), NULL)) AS spread
    FROM steps
    GROUP BY ALL
)
SELECT as_of, ticker, ticker_full, date, dt, 1::BIGINT AS rown, newest.* EXCLUDE (as_of, ticker, ticker_full, date, dt),
       round(spread * 100 * 100) / 100 AS vol_1d, round(spread * sqrt(252) * 100 * 100) / 100 AS vol_1y
FROM newest LEFT JOIN spreads USING (as_of, ticker_full)
