-- The delivery that counts for each listing and instant.
FROM $normalised_feed
QUALIFY row_number() OVER (
    PARTITION BY ticker_full, date
    ORDER BY landed_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC, dividends DESC, stock_splits DESC
) = 1
