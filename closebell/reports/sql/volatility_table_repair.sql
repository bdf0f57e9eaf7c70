WITH changed AS MATERIALIZED (
    SELECT * EXCLUDE (change) FROM $upsert_revised_bars SEMI JOIN $catalog_load USING (ticker_full)
)
FROM (WITH historical_prices AS (FROM changed) FROM $rolling_volatility_table)
