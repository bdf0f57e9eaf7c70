WITH members AS (
    SELECT signal, as_of, ticker, ticker_full,
           (1 + 5 * (rank() OVER (PARTITION BY signal, as_of ORDER BY value) - 1)
              // count(*) OVER (PARTITION BY signal, as_of))::INTEGER AS quintile
    FROM $month_end_snapshots UNPIVOT (value FOR signal IN (r_1mo, r_1y, px_252_dma, vol_1y))
), carried AS (
    SELECT signal, last_day(as_of + 1) AS as_of, ticker, quintile, true AS stays FROM members
), portfolios AS (
    SELECT signal, as_of, quintile, count(*) AS funds, count(*) - count(stays) AS entrants,
           avg(coalesce(growth, 1)) AS growth
    FROM members
    LEFT JOIN carried USING (signal, as_of, ticker, quintile)
    LEFT JOIN (SELECT ticker_full, month_start - 1 AS as_of, growth FROM $calendar_returns) USING (ticker_full, as_of)
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY signal, quintile ORDER BY as_of) AS index_level FROM portfolios
