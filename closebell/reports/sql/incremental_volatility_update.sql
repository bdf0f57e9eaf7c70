SELECT *, if(date < TIMESTAMPTZ '2025-03-01 00:00:00+00', 1, 2) AS update_no
FROM $rolling_volatility_table
WHERE date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
