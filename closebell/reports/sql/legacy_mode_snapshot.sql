WITH ticker_ref AS $legacy_catalog_load
FROM $performance_snapshot
