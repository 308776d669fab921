WITH hanging AS (
    SELECT
        run_id,
        first(process_name ORDER BY event_at_utc, event_id) AS process_name,
        min(event_at_utc) AS started_at_utc
    FROM run_events
    GROUP BY run_id
    HAVING bool_and(status = 'RUNNING')
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM run_events e
        WHERE e.process_name = hanging.process_name AND e.status = 'SUCCESS' AND e.event_at_utc > started_at_utc
    ) AS superseded
FROM hanging
