WITH windows AS (
    SELECT ticker_full, day, ret,
           list_sort(list(ret) OVER (PARTITION BY ticker_full ORDER BY day ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
               AS past
    FROM $daily_returns
    WHERE ret IS NOT NULL
)
SELECT ticker_full, day, ret, -past[13] AS var_95, -list_avg(past[1:13]) AS shortfall_95, ret < past[13] AS is_breach
FROM windows
WHERE len(past) = 250
