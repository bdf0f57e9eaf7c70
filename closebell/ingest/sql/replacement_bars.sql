SELECT DISTINCT * EXCLUDE (trade_day, landed_at)
FROM $normalised_feed SEMI JOIN (FROM $refresh_decisions WHERE action = 'invalidate') USING (ticker_full)
WHERE trade_day BETWEEN DATE '2015-04-13' AND DATE '2025-04-11'
