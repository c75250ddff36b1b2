WITH carried AS (
    SELECT
        client_id, component, version, submitted, document_id,
        unnest(range(greatest(date, '2020-01-10'), DATE '2020-02-10', INTERVAL 1 DAY))::DATE AS day
    FROM ${unified_component_rows}
    WHERE client_id IS NOT NULL AND version IS NOT NULL
), standing AS (
    SELECT day, component, arg_max(version, (submitted, document_id)) AS version
    FROM carried
    GROUP BY day, component, client_id
)
SELECT
    day AS date,
    component,
    version,
    count(*) AS clients,
    count(*) / sum(count(*)) OVER (PARTITION BY day, component) AS share
FROM standing
GROUP BY day, component, version
