SELECT ticker_full,
       CASE WHEN currency = 'GBP' THEN 'base'
            WHEN rate_age_hours IS NULL THEN 'no_rate'
            WHEN rate IS NULL THEN 'null_rate'
            WHEN rate_age_hours > 96 THEN 'stale_rate'
            ELSE 'converted' END AS status,
       currency, count(*) AS bars, min(date)::DATE AS first_day, max(date)::DATE AS last_day,
       floor(max(rate_age_hours))::BIGINT AS max_age_hours
FROM $matched_bars
GROUP BY ALL
