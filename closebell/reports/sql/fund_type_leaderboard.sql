WITH entries AS (
    SELECT fund_type, ticker, description,
           unnest(['1w', '1mo', '3mo', '1y']) AS horizon, unnest([r_1w, r_1mo, r_3mo, r_1y]) AS return_pct
    FROM $performance_snapshot
    WHERE fund_type IS NOT NULL AND date >= DATE '2025-03-28'
)
SELECT fund_type, horizon, side,
       row_number() OVER (PARTITION BY fund_type, horizon, side ORDER BY direction * return_pct, ticker)::INTEGER
           AS place,
       ticker, description, return_pct
FROM entries, (VALUES ('best', -1), ('worst', 1)) AS sides(side, direction)
WHERE return_pct IS NOT NULL
QUALIFY place <= 5
