-- The true numbers that approx_traded_listings estimates.
WITH traded AS (
    SELECT date_trunc('month', timezone('Europe/Paris', date))::DATE AS month_start, ticker_full, count(*) AS bars
    FROM historical_prices
    WHERE date IS NOT NULL AND volume > 0
    GROUP BY ALL
)
SELECT month_start, sum(bars)::BIGINT AS bars, count(*) AS listings,
       (SELECT count(DISTINCT ticker_full) FROM traded AS earlier
        WHERE earlier.month_start BETWEEN traded.month_start - INTERVAL 11 MONTH AND traded.month_start) AS listings_12m
FROM traded
GROUP BY month_start
