WITH RECURSIVE entries AS (FROM $legacy_catalog_load),
links AS (
    SELECT ticker_full AS here, unnest([ticker, alt_ticker]) AS there FROM entries
    UNION
    SELECT unnest([ticker, alt_ticker]), ticker_full FROM entries
), reached AS (
    SELECT ticker_full, ticker_full AS symbol FROM entries
    UNION
    SELECT ticker_full, there FROM reached JOIN links ON here = symbol
)
SELECT ticker_full, min(symbol) AS group_symbol, count(DISTINCT symbol) AS group_listings
FROM reached
WHERE symbol IN (SELECT ticker_full FROM entries)
GROUP BY ticker_full
