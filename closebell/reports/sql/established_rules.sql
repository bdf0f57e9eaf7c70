-- The settings of the established report, as the one-row relation that bar_metrics and year_volatility need.
SELECT 0::DOUBLE AS price_before_history, 252 AS two_years, 504 AS three_years, false AS per_listing,
       TIMESTAMP '2025-04-11' AS year_end
