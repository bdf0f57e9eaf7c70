WITH logged AS (
    SELECT backup_save_path, count(*) AS entries, max(create_timestamp) AS last_logged FROM data_backups GROUP BY ALL
), found AS (
    SELECT backup_save_path, count(date) AS file_rows,
           timezone('UTC', min(date))::DATE AS first_day, timezone('UTC', max(date))::DATE AS last_day
    FROM backup_files LEFT JOIN $backup_bars USING (backup_save_path)
    GROUP BY ALL
)
SELECT backup_save_path, coalesce(entries, 0) AS audit_rows, last_logged, file_rows, first_day, last_day,
       CASE WHEN file_rows IS NULL THEN 'missing_file'
            WHEN entries IS NULL THEN 'unlogged'
            WHEN suffix(backup_save_path, '/' || first_day || '_' || last_day || '.csv') THEN 'ok'
            ELSE 'incomplete' END AS status
FROM logged FULL JOIN found USING (backup_save_path)
