-- The result of verified_backup, without the path, which differs from run to run.
SELECT ticker_full,
       timezone('UTC', min(date))::DATE AS first_day,
       timezone('UTC', max(date))::DATE AS last_day,
       count(*) AS stored_rows,
       count(*) AS backup_rows,
       TIMESTAMPTZ '2025-04-11 21:00:00+00' AS create_timestamp
FROM $purge_dropped_listings
GROUP BY ticker_full
