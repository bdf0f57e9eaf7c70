SELECT date, row_number() OVER (PARTITION BY date ORDER BY z_1d DESC, ticker_full)::INTEGER AS place,
       ticker_full, fund_type, r_1d, z_1d, count(*) OVER (PARTITION BY date) AS unusual_listings
FROM $closing_metrics
WHERE z_1d >= 2 AND r_1d IS NOT NULL
QUALIFY place <= 10
