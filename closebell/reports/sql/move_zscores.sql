WITH series AS $gbp_price_series, rules AS $established_rules
SELECT ticker_full, dt, COLUMNS('^z_') FROM $bar_metrics
