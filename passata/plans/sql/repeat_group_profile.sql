WITH padded AS (
    SELECT
        submission_id,
        multi_key,
        CASE WHEN bool_and(regexp_full_match(multi_key, '[0-9]+')) OVER submission
            THEN lpad(multi_key, (max(length(multi_key)) OVER submission)::INT, '0')
        END AS number
    FROM (SELECT DISTINCT submission_id, multi_key FROM staged_responses WHERE multi_key IS NOT NULL)
    WINDOW submission AS (PARTITION BY submission_id)
), key_lists AS (
    SELECT submission_id, list(multi_key ORDER BY number, multi_key) AS group_keys FROM padded GROUP BY 1
), counts AS (
    SELECT
        submission_id,
        count(*) AS response_count,
        count(*) - count(multi_key) AS header_rows,
        count(multi_key) AS detail_rows,
        count(DISTINCT multi_key) AS group_count
    FROM staged_responses
    GROUP BY 1
)
SELECT counts.*, coalesce(group_keys, []) AS group_keys
FROM counts
LEFT JOIN key_lists USING (submission_id)
