-- The traded bars of catalogued funds, each with the exchange rate in force.
SELECT ticker, ticker_full, timezone('Europe/Paris', bar.date) AS date, close, close * ifnull(rate, 1) AS price,
       volume, currency, 'GBP' AS currency_converted, description, fund_type,
       bar.date AS instant, rate, (epoch_us(bar.date) - epoch_us(quoted_at)) / 3600e6 AS rate_age_hours
FROM $deduplicated_bars AS bar
JOIN $listing_details USING (ticker_full)
ASOF LEFT JOIN $exchange_rates ON currency = quoted AND bar.date >= quoted_at
WHERE volume > 0 AND ticker NOT IN ('EURGBP=X', 'GBP=X')
QUALIFY bar.date = max(bar.date) OVER (PARTITION BY ticker_full, timezone('Europe/Paris', bar.date))
