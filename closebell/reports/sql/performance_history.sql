WITH series AS $gbp_price_series, rules AS $established_rules
SELECT * EXCLUDE (price) FROM $bar_metrics
