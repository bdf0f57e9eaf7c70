WITH returns AS (
    SELECT *, lag(price) OVER (PARTITION BY ticker_full ORDER BY dt) AS was FROM $horizon_returns
), safe AS (
    SELECT DISTINCT ON (dt) dt, r_1mo, r_1y FROM returns WHERE ticker = 'ERNS' ORDER BY ticker_full
), measured AS (
    SELECT *,
           CASE WHEN count(step) OVER latest < 20 THEN NULL
                WHEN min(step) OVER latest = max(step) OVER latest THEN 0
                ELSE 100 * sqrt(252) * stddev_pop(step) OVER latest END AS vol_1y
    FROM (SELECT *, if(price > 0 AND was > 0, ln(price / was), NULL) AS step FROM returns)
    WINDOW latest AS (PARTITION BY ticker_full ORDER BY dt ROWS 251 PRECEDING)
)
SELECT ticker_full, fund.dt, fund.r_1mo - safe.r_1mo AS excess_1mo, fund.r_1y - safe.r_1y AS excess_1y, vol_1y,
       excess_1mo / nullif(vol_1y, 0) AS r_1mo_s, excess_1y / nullif(vol_1y, 0) AS r_1y_s
FROM measured AS fund ASOF LEFT JOIN safe ON fund.dt >= safe.dt
