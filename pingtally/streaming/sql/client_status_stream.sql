WITH flags AS (
    SELECT
        client_id,
        component,
        max(submitted) AS last_seen,
        last(flag ORDER BY submitted, document_id) FILTER (flag IS NOT NULL) AS now_failed,
        bool_or(flag) AS ever_failed
    FROM ${component_rows}
    WHERE side = 'live' AND client_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    client_id,
    max(last_seen) AS last_seen,
    coalesce(list(component ORDER BY component) FILTER (now_failed), []) AS failing,
    coalesce(list(component ORDER BY component) FILTER (ever_failed AND NOT now_failed), [])
        AS recovered
FROM flags
GROUP BY client_id
