-- The log returns of the trailing year in the relation series, under the one-row relation rules.
SELECT ticker, ticker_full, date AS dt, price, if(price > 0 AND was > 0, ln(price / was), NULL) AS log_return
FROM (
    SELECT *, lag(price) OVER (PARTITION BY if(per_listing, ticker_full, ticker) ORDER BY date, ticker_full) AS was
    FROM series, rules
    WHERE date BETWEEN year_end - INTERVAL 1 YEAR AND year_end
)
