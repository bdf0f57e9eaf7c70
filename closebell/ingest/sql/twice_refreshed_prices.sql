-- The price table after one run and an ordinary one behind it. Needs the relations that run_plan needs.
WITH first_prices AS MATERIALIZED $refreshed_prices,
first_archived AS MATERIALIZED (
    SELECT unnest(batch, recursive := true), start_date, end_date FROM $run_plan WHERE action IN ('append', 'replace')
)
FROM (
    WITH historical_prices AS (FROM first_prices),
    newly_archived AS (FROM first_archived),
    run_flags AS (SELECT false AS rewrite_all, false AS skip_backup)
    FROM $refreshed_prices
)
