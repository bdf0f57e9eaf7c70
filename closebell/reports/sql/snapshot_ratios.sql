-- The relation snapshot with its ratios against the risk-free fund.
WITH returns AS (FROM snapshot UNPIVOT INCLUDE NULLS (gain FOR horizon IN (COLUMNS('^r_')))),
ratios AS (
    SELECT fund.ticker, horizon || '_s' AS name, (fund.gain - safe.gain) / nullif(fund.vol_1y, 0) AS ratio
    FROM returns AS fund JOIN (FROM returns WHERE ticker = 'ERNS') AS safe USING (horizon)
), wide AS (
    PIVOT ratios
    ON name IN (r_1d_s, r_1w_s, r_2w_s, r_1mo_s, r_3mo_s, r_6mo_s, r_1y_s, r_2y_s, r_3y_s, r_5y_s)
    USING first(round(ratio * 100) / 100 + 0)
    GROUP BY ticker
)
FROM snapshot JOIN wide USING (ticker)
