FROM $stored_bars
UNION ALL
FROM $append_new_bars
