SELECT *, 100 * product(1 + ret) OVER (PARTITION BY fund_type ORDER BY day) AS index_level
FROM (
    SELECT fund_type, day, count(*) AS members, avg(ret) AS ret
    FROM $daily_returns
    WHERE ret IS NOT NULL AND fund_type IS NOT NULL
    GROUP BY fund_type, day
)
