WITH csv_lines AS (FROM catalog_lines)
SELECT fields[1] AS ticker, fields[2] AS description, fields[3] AS currency, fields[4] AS fund_type,
       fields[1] AS ticker_full
FROM $catalog_fields
WHERE len(fields) = 4 AND fields[1] IS NOT NULL
