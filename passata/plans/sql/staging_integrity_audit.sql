WITH submissions AS (
    SELECT
        coalesce(h.submission_id, r.submission_id) AS submission_id,
        h.submission_id IS NOT NULL AS has_header,
        h.form_id AS header_form_id,
        count(r.response_id) AS response_rows,
        count(r.response_id) - count(DISTINCT r.response_id) AS repeats,
        count(*) FILTER (r.form_id <> h.form_id) AS foreign_rows
    FROM staged_submissions h
    FULL JOIN staged_responses r ON r.submission_id = h.submission_id
    GROUP BY 1, 2, 3
)
SELECT submission_id, 'no_header' AS issue, header_form_id, response_rows, response_rows AS affected_rows
FROM submissions WHERE NOT has_header
UNION ALL
SELECT submission_id, 'no_responses', header_form_id, response_rows, response_rows
FROM submissions WHERE response_rows = 0
UNION ALL
SELECT submission_id, 'null_form', header_form_id, response_rows, response_rows
FROM submissions WHERE has_header AND header_form_id IS NULL
UNION ALL
SELECT submission_id, 'other_form', header_form_id, response_rows, foreign_rows
FROM submissions WHERE foreign_rows > 0
UNION ALL
SELECT submission_id, 'repeated_response', header_form_id, response_rows, repeats
FROM submissions WHERE repeats > 0
