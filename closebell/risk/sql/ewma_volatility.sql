-- The recursion in closed form, which holds for histories of up to about 11,000 returns.
WITH numbered AS (
    SELECT ticker_full, day, ret, row_number() OVER (PARTITION BY ticker_full ORDER BY day) AS n
    FROM $daily_returns
    WHERE ret IS NOT NULL
), weighted AS (
    SELECT *,
           pow(0.94, n) * sum(if(n = 1, 1, 0.06) * ret * ret / pow(0.94, n)) OVER (PARTITION BY ticker_full ORDER BY n)
               AS variance
    FROM numbered
)
SELECT ticker_full, day, 100 * sqrt(252 * variance) AS volatility,
       ret / sqrt(nullif(lag(variance) OVER (PARTITION BY ticker_full ORDER BY n), 0)) AS surprise
FROM weighted
