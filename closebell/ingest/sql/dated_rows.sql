-- The rows of the relation raw_rows whose date text is readable, with its instant and its day as written.
SELECT *,
       timezone('UTC', wall - to_minutes(if(date[20] = '-', -1, 1) * offset_minutes)) AS instant,
       wall::DATE AS trade_day
FROM (
    SELECT *,
           try_strptime(date[1:10] || ' ' || date[12:19], '%Y-%m-%d %H:%M:%S') AS wall,
           try_cast(date[21:22] AS INTEGER) * 60 + try_cast(date[24:25] AS INTEGER) AS offset_minutes
    FROM raw_rows
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d[+-]\d\d:[0-5]\d')
)
WHERE year(wall) > 0 AND offset_minutes <= 18 * 60
