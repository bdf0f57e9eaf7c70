WITH volatility_specs(spec_name, lag_rows, window_rows) AS (
    VALUES ('vol_daily_over_1w', 1, 5), ('vol_daily_over_2w', 1, 10), ('vol_daily_over_1m', 1, 21),
           ('vol_weekly_over_1m', 5, 21), ('vol_weekly_over_3m', 5, 63), ('vol_monthly_over_1y', 21, 252)
), wide AS (
    PIVOT $custom_volatility_specs
    ON spec_name IN (vol_daily_over_1w, vol_daily_over_2w, vol_daily_over_1m,
                     vol_weekly_over_1m, vol_weekly_over_3m, vol_monthly_over_1y)
    USING first(volatility)
    GROUP BY ticker_full, date
)
SELECT ticker, close, date, COLUMNS('^vol_')
FROM $deduplicated_bars JOIN wide USING (ticker_full, date)
WHERE vol_monthly_over_1y IS NOT NULL
