WITH snapshot AS $performance_snapshot
FROM $snapshot_ratios
