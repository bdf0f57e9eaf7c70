WITH bars AS $deduplicated_bars,
priced AS (FROM bars WHERE close > 0),
unadjusted AS (
    SELECT split.ticker_full, split.date AS split_date, split.stock_splits AS ratio
    FROM (FROM priced WHERE stock_splits > 0) AS split
    ASOF JOIN priced AS earlier ON split.ticker_full = earlier.ticker_full AND split.date > earlier.date
    WHERE abs(ln(earlier.close / (split.close * split.stock_splits))) < abs(ln(earlier.close / split.close))
)
SELECT ticker_full, date, close, product(if(split_date > date, ratio, 1)) AS divisor, close / divisor AS adjusted_close
FROM bars JOIN unadjusted USING (ticker_full)
GROUP BY ticker_full, date, close
