WITH daily AS $daily_returns,
calendar AS (
    SELECT ticker_full, arg_min(price, day) AS first_price,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY ticker_full
)
SELECT calendar.ticker_full, calendar.day, daily.day AS price_day, price, daily.day < calendar.day AS is_filled,
       100 * price / first_price AS growth
FROM calendar ASOF JOIN daily ON calendar.ticker_full = daily.ticker_full AND calendar.day >= daily.day
WHERE isodow(calendar.day) <= 5
