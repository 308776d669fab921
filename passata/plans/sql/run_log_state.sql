WITH runs AS (
    SELECT
        run_id,
        last(process_name ORDER BY event_at_utc, event_id) AS process_name,
        min(event_at_utc) FILTER (status = 'RUNNING') AS started_at_utc
    FROM run_events
    GROUP BY run_id
), finishes AS (
    SELECT *
    FROM run_events
    WHERE status <> 'RUNNING'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at_utc DESC, event_id DESC) = 1
)
SELECT
    run_id, runs.process_name, started_at_utc, event_at_utc AS ended_at_utc, coalesce(status, 'RUNNING') AS status,
    submissions_fetched, submissions_after_filter, responses_fetched,
    submissions_inserted, submissions_updated, responses_inserted, responses_updated,
    nullif(substring(error_message, 1, 4000), '') AS error_message
FROM runs
LEFT JOIN finishes USING (run_id)
