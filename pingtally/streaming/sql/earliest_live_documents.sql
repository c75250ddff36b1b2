-- What the deduplicating stream lands if it gets all pings in one batch.
SELECT DISTINCT ON (date, document_id)
    date, document_id, submitted AS submission_timestamp, client_id
FROM ${migration_rows}
WHERE side = 'live'
ORDER BY submitted
