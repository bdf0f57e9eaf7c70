WITH series AS $gbp_price_series, rules AS $established_rules
SELECT * FROM $year_volatility
