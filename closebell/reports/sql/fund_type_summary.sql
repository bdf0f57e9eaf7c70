SELECT grouping(kind) = 1 AS is_total, ifnull(kind, 'all') AS fund_type,
       count(*) AS funds, count(*) FILTER (r_1mo > 0) AS rising_1mo,
       median(r_1mo) AS median_r_1mo, median(r_1y) AS median_r_1y, median(vol_1y) AS median_vol_1y,
       min(r_1y) AS worst_r_1y, max(r_1y) AS best_r_1y
FROM (SELECT *, ifnull(fund_type, 'unclassified') AS kind FROM $performance_snapshot)
WHERE date >= DATE '2025-03-28'
GROUP BY ROLLUP (kind)
HAVING count(*) > 0
