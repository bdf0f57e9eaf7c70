WITH accepted AS (
    SELECT timezone('UTC', landed_at)::DATE AS landing_day, (epoch_us(landed_at) - epoch_us(date)) / 3600e6 AS delay,
           row_number() OVER (PARTITION BY ticker_full, date ORDER BY landed_at) AS attempt
    FROM $normalised_feed
), landed AS (
    SELECT timezone('UTC', landed_at)::DATE AS landing_day, count(*) AS deliveries FROM provider_bars GROUP BY ALL
)
SELECT landing_day, deliveries, deliveries - count(attempt) AS rejected,
       count(*) FILTER (attempt = 1) AS first_deliveries, count(*) FILTER (attempt > 1) AS redeliveries,
       count(*) FILTER (delay > 48) AS late, floor(max(delay))::BIGINT AS max_delay_hours
FROM landed LEFT JOIN accepted USING (landing_day)
GROUP BY landing_day, deliveries
