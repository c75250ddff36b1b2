WITH runs AS (
    SELECT DISTINCT document_id, submitted, client_id, len(failed) > 0 AS any_failed
    FROM ${migration_rows}
    WHERE side = 'live' AND client_id IS NOT NULL
), launches AS (
    SELECT * FROM ${activity_rows} WHERE side = 'live' AND kind = 'baseline'
)
SELECT
    document_id,
    runs.submitted AS submission_timestamp,
    runs.client_id,
    any_failed,
    min(launches.submitted) AS launched_at
FROM runs
LEFT JOIN launches
    ON launches.client_id = runs.client_id
    AND launches.submitted BETWEEN runs.submitted AND runs.submitted + INTERVAL 60 MINUTES
GROUP BY ALL
