WITH days AS (
    SELECT fund_type, date, count(*) AS listings,
           count(*) FILTER (r_1d > 0) AS advancers, count(*) FILTER (r_1d < 0) AS decliners,
           count(*) FILTER (px_63_dma > 0) AS above_63_dma, count(*) FILTER (px_252_dma > 0) AS above_252_dma
    FROM $closing_metrics
    WHERE fund_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(advancers - decliners) OVER (PARTITION BY fund_type ORDER BY date)::BIGINT AS advance_decline_line
FROM days
