SELECT * EXCLUDE (instant, rate, rate_age_hours) FROM $matched_bars
