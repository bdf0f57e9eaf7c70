-- The bars in the content of each row of the relation csv_files, with that row's file_id and each day as written.
WITH lines AS (
    SELECT file_id,
           string_split(replace(lower(split_part(content, chr(10), 1)), ' ', '_'), ',') AS header,
           string_split(unnest(string_split(content, chr(10))[2:]), ',') AS fields
    FROM csv_files
), raw_rows AS (
    SELECT file_id,
           fields[list_position(header, 'date')] AS date,
           fields[list_position(header, 'volume')] AS volume,
           list_transform(
               list_transform(['open', 'high', 'low', 'close', 'dividends', 'stock_splits'],
                              lambda name: fields[list_position(header, name)]),
               lambda field: if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
           ) AS numbers
    FROM lines
    WHERE len(fields) = len(header)
)
SELECT file_id, trade_day, instant AS date,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       if(regexp_full_match(volume, '[+-]?\d+'), try_cast(volume AS BIGINT), NULL) AS volume,
       numbers[5] AS dividends, numbers[6] AS stock_splits
FROM $dated_rows
