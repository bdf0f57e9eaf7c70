WITH falls AS (
    SELECT ticker_full, day, price, max(price) OVER (PARTITION BY ticker_full ORDER BY day) AS peak,
           1 - price / peak AS drawdown
    FROM $daily_returns
), troughs AS (
    SELECT DISTINCT ON (ticker_full) ticker_full, day AS trough_day, peak AS trough_peak
    FROM falls
    WHERE drawdown > 0
    ORDER BY drawdown DESC, day
)
SELECT ticker_full, max(drawdown) AS max_drawdown,
       max(day) FILTER (day < trough_day AND price = trough_peak) AS peak_day,
       trough_day,
       min(day) FILTER (day > trough_day AND price >= trough_peak) AS recovery_day,
       arg_max(drawdown, day) AS current_drawdown
FROM falls LEFT JOIN troughs USING (ticker_full)
GROUP BY ticker_full, trough_day
