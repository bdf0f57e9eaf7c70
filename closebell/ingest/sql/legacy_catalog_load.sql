WITH csv_lines AS (FROM legacy_catalog_lines)
SELECT fields[1] AS ticker, fields[2] AS ticker_full, fields[3] AS currency, fields[4] AS description,
       fields[5] AS fund_type, fields[6] AS alt_ticker
FROM $catalog_fields
WHERE len(fields) = 6 AND fields[2] IS NOT NULL
