-- Each client's attempts at each component in order, every document once, with their neighbours.
SELECT
    client_id,
    component,
    submitted,
    failed,
    failure_code,
    row_number() OVER in_order AS number,
    lag(failed) OVER in_order AS previous_failed,
    lead(failed) OVER in_order AS next_failed,
    lead(failure_code) OVER in_order AS next_failure_code
FROM ${component_rows}
WHERE side = 'stable' AND first_copy AND client_id IS NOT NULL AND attempted
WINDOW in_order AS (PARTITION BY client_id, component ORDER BY submitted, document_id)
