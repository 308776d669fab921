SELECT
    response_id, submission_id, loaded_at_utc, response_ordinal, value_text, form_id, label, multi_key,
    count(*) OVER (PARTITION BY response_id) AS copies
FROM staged_responses
QUALIFY row_number() OVER (
    PARTITION BY response_id
    ORDER BY loaded_at_utc DESC NULLS LAST, submission_id DESC, response_ordinal DESC NULLS LAST,
        value_text DESC NULLS LAST, form_id DESC, label DESC NULLS LAST, multi_key DESC NULLS LAST
) = 1
