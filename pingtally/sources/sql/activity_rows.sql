-- Every migration, baseline and legacy ping of both sides.
WITH baseline AS (
    SELECT 'stable' AS side, * FROM baseline_stable UNION ALL SELECT 'live', * FROM baseline_live
), pings AS (
    SELECT 'migration' AS kind, side, client_id, submitted FROM ${migration_rows}
    UNION ALL
    SELECT 'baseline', side, client_info.client_id, make_timestamp(epoch_us(submission_timestamp))
    FROM baseline
    UNION ALL
    SELECT 'legacy', side, client_id, submitted FROM ${legacy_rows}
)
SELECT
    *, kind <> 'legacy' AS migrated, submitted::DATE AS date, date_trunc('hour', submitted) AS hour
FROM pings
