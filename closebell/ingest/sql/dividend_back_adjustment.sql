WITH ours AS $deduplicated_bars,
theirs AS $latest_deliveries,
factors AS (
    SELECT paid.ticker_full, product(earlier.close / (earlier.close + paid.dividends)) AS factor
    FROM theirs AS paid
    ASOF JOIN (FROM theirs WHERE close > 0) AS earlier
        ON paid.ticker_full = earlier.ticker_full AND paid.date > earlier.date
    WHERE paid.dividends > 0
      AND paid.date > (SELECT max(date) FROM ours WHERE ours.ticker_full = paid.ticker_full)
    GROUP BY paid.ticker_full
)
SELECT ticker_full, date, close, factor, close * factor AS adjusted_close
FROM ours JOIN factors USING (ticker_full)
