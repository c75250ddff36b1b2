SELECT date, document_id, submitted AS submission_timestamp, client_id, side = 'live' AS inserted
FROM (SELECT * FROM ${migration_rows} WHERE side = 'stable' UNION ALL SELECT * FROM ${late_pings})
