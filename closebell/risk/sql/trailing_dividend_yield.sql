WITH days AS (
    SELECT ticker_full, timezone('Europe/Paris', date)::DATE AS day,
           arg_max(close, date) FILTER (close > 0) AS close, max(dividends) FILTER (dividends > 0) AS paid
    FROM $deduplicated_bars
    WHERE day BETWEEN DATE '2024-04-12' AND DATE '2025-04-11' AND ticker NOT IN ('EURGBP=X', 'GBP=X')
    GROUP BY ticker_full, day
)
SELECT ticker_full, arg_max(close, day) FILTER (close IS NOT NULL) AS latest_close, count(paid) AS payments,
       ifnull(sum(paid), 0) AS dividends, max(day) FILTER (paid > 0) AS last_payment_day,
       100 * dividends / latest_close AS yield_pct
FROM days
GROUP BY ticker_full
HAVING count(close) > 0
