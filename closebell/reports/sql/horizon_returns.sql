WITH series AS $gbp_price_series, rules AS $established_rules
SELECT ticker, ticker_full, dt, price, COLUMNS('^r_') FROM $bar_metrics
