FROM $normalised_feed AS bar
WHERE EXISTS (
    FROM $aligned_requests AS request
    WHERE status = 'fetch' AND request.ticker_full = bar.ticker_full
      AND trade_day >= start_date AND trade_day < end_date
)
