WITH usable AS (SELECT quoted, quoted_at, if(rate > 0, rate, NULL) AS rate FROM $exchange_rates),
crossed AS (
    SELECT ticker_full, date, currency, close, usd.rate AS per_dollar, eur.rate AS per_euro,
           close * CASE currency WHEN 'GBP' THEN 1 WHEN 'USD' THEN usd.rate WHEN 'EUR' THEN eur.rate END AS pounds
    FROM $matched_bars
    ASOF LEFT JOIN (FROM usable WHERE quoted = 'USD') AS usd ON instant >= usd.quoted_at
    ASOF LEFT JOIN (FROM usable WHERE quoted = 'EUR') AS eur ON instant >= eur.quoted_at
)
SELECT ticker_full, date, currency, close,
       if(currency = 'USD', close, pounds / per_dollar) AS price_usd,
       if(currency = 'EUR', close, pounds / per_euro) AS price_eur
FROM crossed
