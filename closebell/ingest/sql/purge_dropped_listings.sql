FROM $stored_bars
WHERE ticker_full IN (SELECT ticker_full FROM $catalog_load)
