WITH pings AS (
    SELECT 'migration' AS ping_kind, true AS live, document_id, submission_timestamp
    FROM migration_live
    UNION ALL SELECT 'migration', false, document_id, submission_timestamp FROM migration_stable
    UNION ALL SELECT 'baseline', true, document_id, submission_timestamp FROM baseline_live
    UNION ALL SELECT 'baseline', false, document_id, submission_timestamp FROM baseline_stable
    UNION ALL SELECT 'core', true, document_id, submission_timestamp FROM core_live
    UNION ALL SELECT 'core', false, document_id, submission_timestamp FROM core_stable
), counts AS (
    SELECT
        ping_kind,
        make_timestamp(epoch_us(submission_timestamp))::DATE AS date,
        count(*) FILTER (live) AS live_rows,
        count(*) FILTER (NOT live) AS stable_rows,
        count(DISTINCT document_id) FILTER (live) AS in_live,
        count(DISTINCT document_id) FILTER (NOT live) AS in_stable,
        count(DISTINCT document_id) AS in_either
    FROM pings
    GROUP BY ALL
)
SELECT
    ping_kind, date, live_rows, stable_rows,
    in_live + in_stable - in_either AS shared_documents,
    in_either - in_stable AS only_live,
    in_either - in_live AS only_stable
FROM counts
