SELECT ticker_full, timezone('Europe/Paris', max(date))::DATE AS latest_day,
       DATE '2015-04-13' AS start_date, DATE '2025-04-12' AS end_date
FROM $catalog_load
LEFT JOIN historical_prices USING (ticker_full)
GROUP BY ticker_full
