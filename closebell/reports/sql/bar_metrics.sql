-- Every metric on every row of the relation series, under the one-row relation rules.
WITH horizons AS (
    SELECT unnest(['1d', '1w', '2w', '1mo', '3mo', '6mo', '1y', '2y', '3y', '5y']) AS horizon,
           unnest([1, 5, 10, 21, 63, 126, 252, two_years, three_years, 1260]) AS bars_back,
           price_before_history
    FROM rules
), numbered AS (
    SELECT ticker_full, date, price, row_number() OVER (PARTITION BY ticker_full ORDER BY date) AS bar_no FROM series
), moves AS (
    SELECT now.ticker_full, now.date, now.price, horizon,
           now.price - if(was.bar_no IS NULL, price_before_history, was.price) AS move
    FROM (FROM numbered, horizons) AS now
    LEFT JOIN numbered AS was ON was.ticker_full = now.ticker_full AND was.bar_no = now.bar_no - bars_back
), metrics AS (
    SELECT ticker_full, date, 'r_' || horizon AS metric, (price / nullif(price - move, 0) - 1) * 100 AS amount
    FROM moves
    UNION ALL
    SELECT ticker_full, date, 'z_' || horizon,
           if(min(move) OVER recent < max(move) OVER recent, abs(move) / stddev_pop(move) OVER recent, NULL)
    FROM moves
    WHERE horizon IN ('1d', '1w', '2w', '1mo')
    WINDOW recent AS (PARTITION BY ticker_full, horizon ORDER BY date RANGE to_days(21) PRECEDING)
    UNION ALL
    SELECT ticker_full, date, 'px_' || span || '_dma', (price / nullif(avg(price) OVER recent, 0) - 1) * 100
    FROM (SELECT *, unnest([21, 63, 252]) AS span FROM numbered)
    WINDOW recent AS (PARTITION BY ticker_full, span ORDER BY date RANGE to_days(span) PRECEDING)
), wide AS (
    PIVOT metrics
    ON metric IN (r_1d, r_1w, r_2w, r_1mo, r_3mo, r_6mo, r_1y, r_2y, r_3y, r_5y,
                  z_1d, z_1w, z_2w, z_1mo, px_21_dma, px_63_dma, px_252_dma)
    USING first(round(amount * 100) / 100 + 0)
    GROUP BY ticker_full, date
)
SELECT ticker, ticker_full, date::DATE AS date, date AS dt,
       list_reduce([description, 'iShares ', 'MSCI ', 'SPDR® '], lambda name, word: replace(name, word, ''))
           AS description,
       fund_type, wide.* EXCLUDE (ticker_full, date), price
FROM series JOIN wide USING (ticker_full, date)
