WITH checked AS (
    SELECT *,
           open + high + low + close IS NULL AS lacks_price,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS not_positive,
           NOT lacks_price AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high) AS out_of_range
    FROM $stored_bars
)
SELECT ticker,
       count(*) AS bars,
       count(*) - count(date) AS undated,
       count(date) - count(DISTINCT (ticker_full, date)) FILTER (date IS NOT NULL) AS surplus,
       count(*) FILTER (lacks_price) AS missing_price,
       count(*) FILTER (not_positive) AS non_positive_price,
       count(*) FILTER (out_of_range) AS broken_range,
       count(*) FILTER (volume IS NULL OR volume <= 0) AS untraded,
       count(*) FILTER (date IS NULL OR lacks_price OR not_positive OR out_of_range) AS faulty
FROM checked
GROUP BY ticker
