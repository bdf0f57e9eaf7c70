WITH paired AS (
    SELECT ticker_full, date, ours.ticker IS NOT NULL AS is_stored, theirs.ticker IS NOT NULL AS is_fed,
           is_stored AND is_fed AND ((ours.close IS NULL) <> (theirs.close IS NULL)
                                     OR abs(ours.close - theirs.close) > 0.0001 * abs(ours.close)) AS differs,
           if(ours.close > 0 AND theirs.close > 0, theirs.close / ours.close, NULL) AS ratio
    FROM $deduplicated_bars AS ours
    FULL JOIN $latest_deliveries AS theirs USING (ticker_full, date)
)
SELECT ticker_full,
       count(*) FILTER (NOT is_fed) AS only_stored,
       count(*) FILTER (NOT is_stored) AS only_feed,
       count(*) FILTER (is_stored AND is_fed) AS matched,
       count(*) FILTER (differs) AS differing,
       min(date) FILTER (differs) AS first_differing,
       max(date) FILTER (differs) AS last_differing,
       median(ratio) AS median_ratio
FROM paired
GROUP BY ticker_full
