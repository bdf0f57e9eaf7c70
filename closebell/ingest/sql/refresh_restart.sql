SELECT ticker_full,
       count(ticker) AS bars,
       max(date) AS latest_date,
       (action = 'invalidate')::BIGINT AS new_audit_rows,
       (action = 'append' AND batch_rows > 0)::BIGINT AS new_batches
FROM $refresh_decisions
LEFT JOIN $incremental_refresh USING (ticker_full)
GROUP BY ticker_full, action, batch_rows
