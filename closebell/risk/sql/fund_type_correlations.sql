WITH levels AS $fund_type_index
SELECT year(day)::INTEGER AS year, a.fund_type AS type_a, b.fund_type AS type_b, count(*) AS days,
       252 * covar_samp(a.ret, b.ret) AS covariance,
       if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL) AS correlation
FROM levels AS a JOIN levels AS b USING (day)
WHERE a.fund_type < b.fund_type
GROUP BY year(day), type_a, type_b
HAVING count(*) >= 20
