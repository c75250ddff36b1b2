WITH coded AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY date, component) AS all_clients
    FROM ${unified_component_rows}
    WHERE client_id IS NOT NULL AND failure_code IS NOT NULL
), counts AS (
    SELECT date, component, failure_code, all_clients, count(DISTINCT client_id) AS clients
    FROM coded
    GROUP BY ALL
)
SELECT
    date,
    component,
    (row_number() OVER (PARTITION BY date, component ORDER BY clients DESC, failure_code))::INT
        AS rank,
    coalesce(label, failure_code::VARCHAR) AS failure_reason,
    clients,
    clients / all_clients AS share
FROM counts
LEFT JOIN reason_codes ON kind = 'failure' AND code = failure_code
QUALIFY rank <= 3
