WITH numbered AS (
    SELECT DISTINCT client_id, seq, document_id
    FROM ${migration_rows}
    WHERE side = 'stable' AND client_id IS NOT NULL AND seq >= 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, seq) AS sharing FROM numbered
)
SELECT
    client_id,
    count(DISTINCT seq) AS numbers,
    count(DISTINCT seq) FILTER (sharing > 1) AS reused_numbers,
    count(*) AS documents,
    max(sharing) AS most_per_number
FROM counted
GROUP BY client_id
HAVING reused_numbers >= 2
