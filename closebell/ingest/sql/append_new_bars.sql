SELECT * EXCLUDE (trade_day, landed_at) FROM $normalised_feed
EXCEPT
FROM $stored_bars
