WITH moved AS (
    SELECT request_id, ticker_full, timezone('UTC', requested_at) AS asked,
           start_date + CASE dayname(start_date) WHEN 'Saturday' THEN 2 WHEN 'Sunday' THEN 1 ELSE 0 END AS start_date,
           end_date - CASE dayname(end_date) WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 ELSE 0 END AS end_date
    FROM fetch_requests
)
SELECT request_id, ticker_full, start_date, end_date,
       CASE WHEN ticker_full IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'invalid'
            WHEN start_date > end_date THEN 'skip'
            WHEN start_date = end_date AND start_date = asked::DATE AND hour(asked) < 20 THEN 'skip'
            ELSE 'fetch' END AS status
FROM moved
