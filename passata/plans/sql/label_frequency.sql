SELECT
    form_id,
    regexp_replace(coalesce(label, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
    count(*) AS response_count,
    count(multi_key) AS grouped_count,
    count(DISTINCT submission_id) AS submission_count
FROM staged_responses
GROUP BY 1, 2
