SELECT
    form_id,
    count(submission_id) AS submission_count,
    max(created_at_utc) AS high_water_mark,
    date_trunc('second', max(created_at_utc) - INTERVAL 24 HOUR) AS created_after,
    (SELECT max(created_at_utc) FROM staged_submissions) AS global_high_water_mark
FROM (SELECT DISTINCT form_id FROM form_registry)
FULL JOIN staged_submissions USING (form_id)
WHERE form_id IS NOT NULL
GROUP BY 1
