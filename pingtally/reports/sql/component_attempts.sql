WITH attempts AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY run, component, client_id ORDER BY submitted, document_id)
            AS n
    FROM ${unified_component_rows}
    WHERE attempted AND run IS NOT NULL
)
SELECT
    date,
    date_trunc('minute', submitted) AS minute,
    component,
    coalesce(version, '1') AS version,
    count(*) AS attempts,
    count(*) FILTER (n > 1) AS retries,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (NOT failed) AS successes
FROM attempts
GROUP BY ALL
