SELECT DISTINCT * EXCLUDE (trade_day, landed_at)
FROM $normalised_feed
WHERE trade_day BETWEEN DATE '2015-04-13' AND DATE '2025-04-11'
  AND ticker_full IN (SELECT ticker_full FROM $catalog_load)
