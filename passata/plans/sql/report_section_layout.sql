WITH kept AS (
    SELECT report_id, row_no, coalesce(section_name, '') AS section_name, coalesce(metric, '') AS metric
    FROM report_rows
    WHERE regexp_matches(concat(section_name, metric), '[^\s\v\x85\pZ]')
), lines AS (
    SELECT report_id, row_no, 'heading' AS line_type, section_name AS line_text
    FROM kept
    WHERE section_name <> ''
    QUALIFY section_name IS DISTINCT FROM lag(section_name) OVER (PARTITION BY report_id ORDER BY row_no)
    UNION ALL
    SELECT report_id, row_no, 'metric', metric FROM kept
)
SELECT
    report_id,
    (row_number() OVER (PARTITION BY report_id ORDER BY row_no, line_type))::INT AS line_no,
    line_type, line_text, row_no
FROM lines
