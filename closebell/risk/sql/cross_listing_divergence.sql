WITH gaps AS (
    SELECT ticker, ticker_full, abs(ret - median(ret) OVER same_day) AS gap, count(*) OVER same_day AS listings
    FROM $daily_returns
    WHERE ret IS NOT NULL
    WINDOW same_day AS (PARTITION BY ticker, day)
)
SELECT ticker, ticker_full, count(*) AS days, avg(gap) AS mean_gap, max(gap) AS max_gap, max(listings) AS max_listings
FROM gaps
WHERE listings > 1
GROUP BY ALL
