-- The document and time of every row received. A row counts as often as the side with more of it has it.
WITH sides AS (
    SELECT 'migration' AS ping_kind, 'stable' AS side, document_id, submission_timestamp FROM migration_stable
    UNION ALL SELECT 'migration', 'live', document_id, submission_timestamp FROM migration_live
    UNION ALL SELECT 'baseline', 'stable', document_id, submission_timestamp FROM baseline_stable
    UNION ALL SELECT 'baseline', 'live', document_id, submission_timestamp FROM baseline_live
    UNION ALL SELECT 'core', 'stable', document_id, submission_timestamp FROM core_stable
    UNION ALL SELECT 'core', 'live', document_id, submission_timestamp FROM core_live
)
SELECT DISTINCT
    ping_kind,
    document_id,
    make_timestamp(epoch_us(submission_timestamp)) AS submitted,
    row_number() OVER (PARTITION BY ping_kind, side, document_id, submission_timestamp) AS copy
FROM sides
