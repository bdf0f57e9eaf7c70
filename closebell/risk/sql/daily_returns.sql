WITH closing AS (
    SELECT ticker_full, date::DATE AS day, ticker, fund_type, currency, close, price
    FROM $matched_bars
    WHERE close > 0 AND (currency = 'GBP' OR rate > 0)
    QUALIFY date = max(date) OVER (PARTITION BY ticker_full, date::DATE)
)
SELECT * REPLACE (if(abs(ret) <= 0.4, ret, NULL) AS ret)
FROM (SELECT *, price / lag(price) OVER (PARTITION BY ticker_full ORDER BY day) - 1 AS ret FROM closing)
