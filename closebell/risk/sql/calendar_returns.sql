WITH months AS (
    SELECT ticker_full, date_trunc('month', day)::DATE AS month_start, count(*) AS days,
           product(1 + ret) AS growth, max(ret) AS best_ret, min(ret) AS worst_ret
    FROM $daily_returns
    WHERE ret IS NOT NULL
    GROUP BY ALL
)
SELECT ticker_full, month_start, days, growth,
       product(growth) OVER (PARTITION BY ticker_full, year(month_start) ORDER BY month_start) AS ytd_growth,
       best_ret, worst_ret
FROM months
