WITH marks AS (
    SELECT ticker_full, timezone('Europe/Paris', max(date))::DATE AS latest_day,
           coalesce(latest_day, DATE '2015-04-11') + 1 AS next_day
    FROM $catalog_load
    LEFT JOIN historical_prices USING (ticker_full)
    GROUP BY ticker_full
)
SELECT ticker_full, latest_day,
       next_day + CASE dayname(next_day) WHEN 'Saturday' THEN 2 WHEN 'Sunday' THEN 1 ELSE 0 END AS start_date,
       DATE '2025-04-12' AS end_date
FROM marks
WHERE start_date <= end_date
