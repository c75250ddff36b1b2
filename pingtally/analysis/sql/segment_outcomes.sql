WITH per_client AS (
    SELECT
        first(os_version ORDER BY submitted, document_id) AS os_version,
        first(device_model ORDER BY submitted, document_id) AS device_model,
        max(len(failed)) > 0 AS in_trouble
    FROM ${unified_rows}
    WHERE client_id IS NOT NULL
    GROUP BY client_id
)
SELECT
    os_version,
    device_model,
    count(*) AS clients,
    count(*) FILTER (in_trouble) AS troubled,
    troubled / clients AS trouble_rate,
    trouble_rate / (SELECT nullif(avg(in_trouble::INT), 0) FROM per_client) AS lift
FROM per_client
GROUP BY os_version, device_model
