WITH historical_prices AS $latest_deliveries
FROM $gbp_price_series
