-- The one catalog row that describes each listing.
SELECT DISTINCT ON (ticker_full) ticker_full, currency, description, fund_type
FROM ticker_ref
WHERE ticker_full IS NOT NULL
ORDER BY currency NULLS LAST, description NULLS LAST, fund_type NULLS LAST
