-- Pounds per unit of each currency, from each instant on.
SELECT MAP {'EURGBP=X': 'EUR', 'GBP=X': 'USD'}[ticker] AS quoted, date AS quoted_at,
       first(close ORDER BY ticker_full) AS rate
FROM $deduplicated_bars
WHERE quoted IS NOT NULL
GROUP BY ALL
