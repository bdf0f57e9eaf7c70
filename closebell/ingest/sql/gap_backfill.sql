WITH stored AS (SELECT *, timezone('Europe/Paris', date)::DATE AS day FROM $deduplicated_bars),
winners AS (SELECT * EXCLUDE (trade_day, landed_at) FROM $latest_deliveries),
gaps AS (
    SELECT ticker_full, start_date,
           max(date) FILTER (day < start_date) AS anchor_date,
           arg_max_null(close, date) FILTER (day < start_date) AS anchor_close,
           min(date) FILTER (day >= start_date) AS next_date
    FROM $interior_gap_requests JOIN stored USING (ticker_full)
    GROUP BY ALL
), fillable AS (
    SELECT gaps.* FROM gaps JOIN winners USING (ticker_full)
    WHERE date = anchor_date AND close > 0 AND anchor_close > 0 AND abs(close - anchor_close) <= 1e-4 * anchor_close
)
SELECT winners.*, start_date
FROM winners JOIN fillable USING (ticker_full)
WHERE date > anchor_date AND date < next_date
