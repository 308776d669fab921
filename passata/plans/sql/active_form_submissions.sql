SELECT process_name, submission_id, form_id, submission_number, submission_name, created_at_utc, revision, status
FROM staged_submissions
JOIN (
    SELECT DISTINCT etl_process_name AS process_name, form_id
    FROM form_registry
    WHERE is_active AND etl_process_name IS NOT NULL
) USING (form_id)
