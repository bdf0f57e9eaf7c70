-- The snapshot of the relation series, under the one-row relation rules.
SELECT ticker, ticker_full, date, dt, 1::BIGINT AS rown, bar.* EXCLUDE (ticker, ticker_full, date, dt, price),
       vol_1d, vol_1y
FROM $bar_metrics AS bar
LEFT JOIN $year_volatility USING (ticker_full)
QUALIFY row_number() OVER (
    PARTITION BY if((SELECT per_listing FROM rules), ticker_full, ticker) ORDER BY dt DESC, ticker_full
) = 1
