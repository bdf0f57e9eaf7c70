WITH replacements AS MATERIALIZED $replacement_bars,
paired AS (
    SELECT reloaded.ticker_full, saved.date AS saved_date, live.date AS live_date,
           saved.close AS saved_close, live.close AS live_close,
           if(saved.close > 0 AND live.close > 0, live.close / saved.close, NULL) AS ratio
    FROM (SELECT DISTINCT ticker_full FROM replacements) AS reloaded
    LEFT JOIN $deduplicated_bars AS saved ON saved.ticker_full = reloaded.ticker_full
    LEFT JOIN (WITH historical_prices AS (FROM replacements) FROM $deduplicated_bars) AS live
        ON live.ticker_full = saved.ticker_full AND live.date = saved.date
)
SELECT ticker_full, count(saved_date) AS backup_rows, count(live_date) AS matched,
       count(live_date) FILTER (saved_close IS DISTINCT FROM live_close) AS restated,
       min(ratio) AS min_ratio, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM paired
GROUP BY ALL
