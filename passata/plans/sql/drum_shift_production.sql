SELECT
    start_date,
    coalesce(nullif(lower(regexp_replace(shift_time, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''), 'unknown')
        AS shift_name,
    count(*) AS drums_filled,
    count(DISTINCT submission_id) AS submission_count,
    coalesce(sum(content_weight), 0) AS content_weight_kg,
    coalesce(sum(gross_weight), 0) AS gross_weight_kg,
    avg(content_weight) AS avg_content_weight_kg,
    count(*) - count(content_weight) AS unweighed_drums,
    count(*) FILTER (regexp_full_match(lower(lid_seal_status), '[\s\v\x85\pZ]*bad[\s\v\x85\pZ]*')) AS bad_seals
FROM staged_drums
WHERE start_date IS NOT NULL
GROUP BY 1, 2
