WITH days AS (
    SELECT DISTINCT ticker_full, timezone('Europe/Paris', date)::DATE AS day
    FROM historical_prices
    WHERE date IS NOT NULL
), steps AS (
    SELECT *, lead(day) OVER (PARTITION BY ticker_full ORDER BY day) - day AS step FROM days
), skipped AS (
    SELECT ticker_full, day, day + unnest(range(1, step))::INTEGER AS missed FROM steps
)
SELECT ticker_full, min(missed) AS start_date, max(missed) + 1 AS end_date, count(*) AS missing_weekdays
FROM skipped
WHERE isodow(missed) <= 5
GROUP BY ticker_full, day
HAVING count(*) >= 3
