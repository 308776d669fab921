SELECT
    process_name,
    updated_at_utc IS NULL AS control_row_created,
    last_created_after_utc AS watermark,
    coalesce(
        strftime(make_timestamp(epoch_us(last_created_after_utc)) - INTERVAL 6 HOUR, '%Y-%m-%dT%H:%M:%SZ'),
        '2025-01-01T00:00:00Z'
    ) AS created_after,
    coalesce(forms, 0) AS active_forms
FROM process_control
FULL JOIN (
    SELECT etl_process_name AS process_name, count(DISTINCT form_id) AS forms
    FROM form_registry
    WHERE is_active AND etl_process_name IS NOT NULL
    GROUP BY 1
) USING (process_name)
