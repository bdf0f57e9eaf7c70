-- Each listing's last row of the performance history on every day.
FROM $performance_history
QUALIFY dt = max(dt) OVER (PARTITION BY ticker_full, date)
