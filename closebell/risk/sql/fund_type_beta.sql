WITH compared AS (
    SELECT ticker_full, fund_type, ret,
           avg(ret) OVER (PARTITION BY fund_type, day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peer
    FROM $daily_returns
    WHERE ret IS NOT NULL AND fund_type IS NOT NULL AND day BETWEEN DATE '2024-04-12' AND DATE '2025-04-11'
)
SELECT ticker_full, fund_type, count(*) AS days,
       if(min(peer) < max(peer), regr_slope(ret, peer), NULL) AS beta,
       if(min(peer) < max(peer) AND min(ret) < max(ret), corr(ret, peer), NULL) AS correlation,
       sqrt(252) * stddev_pop(ret - peer) AS tracking_error
FROM compared
WHERE peer IS NOT NULL
GROUP BY ticker_full, fund_type
HAVING count(*) >= 60
