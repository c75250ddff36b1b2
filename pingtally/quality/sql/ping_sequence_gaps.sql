WITH received AS (
    SELECT
        client_id,
        seq,
        min(submitted) AS noticed_at,
        lag(seq, 1, -1) OVER (PARTITION BY client_id ORDER BY seq) + 1 AS first_missing
    FROM ${migration_rows}
    WHERE client_id IS NOT NULL AND seq >= 0
    GROUP BY client_id, seq
)
SELECT
    client_id, first_missing, seq - 1 AS last_missing, seq - first_missing AS lost_pings, noticed_at
FROM received
WHERE first_missing < seq
