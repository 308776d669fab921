WITH runs AS (
    SELECT
        run_id,
        first(process_name ORDER BY event_at_utc, event_id) AS process_name,
        date_trunc('month', make_timestamp(epoch_us(min(event_at_utc))))::DATE AS run_month,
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
    runs.process_name,
    run_month,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status IS NULL) AS unfinished,
    avg((epoch_us(event_at_utc) - epoch_us(started_at_utc)) / 1e6) AS avg_runtime_seconds,
    sum(coalesce(submissions_inserted, 0))::BIGINT AS submissions_inserted,
    sum(coalesce(submissions_updated, 0))::BIGINT AS submissions_updated,
    sum(coalesce(responses_inserted, 0))::BIGINT AS responses_inserted,
    sum(coalesce(responses_updated, 0))::BIGINT AS responses_updated
FROM runs
LEFT JOIN finishes USING (run_id)
GROUP BY 1, 2
