SELECT date, document_id, submitted AS submission_timestamp, client_id, app_build
FROM ${unified_rows}
