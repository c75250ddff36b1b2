WITH RECURSIVE failures AS (
    SELECT DISTINCT client_id, component
    FROM ${component_rows}
    WHERE side = 'stable' AND client_id IS NOT NULL AND failed
), singles AS (
    SELECT
        *,
        count(DISTINCT client_id) OVER () AS troubled,
        count(*) OVER (PARTITION BY component) / troubled AS support
    FROM failures
), sets AS (
    SELECT client_id, troubled, [component] AS members, support AS if_independent FROM singles
    UNION ALL
    SELECT sets.client_id, sets.troubled, list_append(members, component), if_independent * support
    FROM sets
    JOIN singles ON singles.client_id = sets.client_id AND component > members[-1]
)
SELECT
    array_to_string(members, ',') AS components,
    len(members)::INT AS set_size,
    count(*) AS clients,
    clients / troubled AS support,
    support / min(if_independent) AS lift
FROM sets
GROUP BY members, troubled
HAVING 20 * clients >= troubled
