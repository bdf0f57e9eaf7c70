WITH points AS (
    SELECT ticker, fund_type,
           rank() OVER (ORDER BY r_3mo) - 1 AS momentum_points,
           rank() OVER (ORDER BY r_6mo_s) - 1 AS ratio_points,
           rank() OVER (ORDER BY vol_1y DESC) - 1 AS calm_points
    FROM $risk_adjusted_snapshot
    WHERE date >= DATE '2025-03-28' AND r_3mo + r_6mo_s + vol_1y IS NOT NULL
)
SELECT *,
       (momentum_points + ratio_points + calm_points) / nullif(3 * (count(*) OVER () - 1), 0) AS score,
       rank() OVER (ORDER BY momentum_points + ratio_points + calm_points DESC) AS score_rank
FROM points
