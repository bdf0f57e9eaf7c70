WITH edited AS $catalog_load,
was AS $listing_details,
now AS (WITH ticker_ref AS (FROM edited) FROM $listing_details)
SELECT coalesce(was.ticker_full, now.ticker_full) AS ticker_full,
       CASE WHEN was.ticker_full IS NULL THEN 'added' WHEN now.ticker_full IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       was.description AS old_description, now.description AS new_description,
       was.currency AS old_currency, now.currency AS new_currency,
       was.fund_type AS old_fund_type, now.fund_type AS new_fund_type
FROM was FULL JOIN now ON was.ticker_full = now.ticker_full
WHERE [was.ticker_full, was.description, was.currency, was.fund_type]
      IS DISTINCT FROM [now.ticker_full, now.description, now.currency, now.fund_type]
