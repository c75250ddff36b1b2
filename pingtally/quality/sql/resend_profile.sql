WITH documents AS (
    SELECT
        ping_kind,
        count(*) AS copies,
        (epoch_us(max(submitted)) - epoch_us(min(submitted))) / 60e6 AS minutes,
        count(DISTINCT submitted::DATE) AS dates
    FROM ${received_envelopes}
    GROUP BY ping_kind, document_id
)
SELECT
    ping_kind,
    CASE
        WHEN copies = 1 THEN 'single'
        WHEN minutes = 0 THEN 'same_instant'
        WHEN minutes < 15 THEN 'under_15m'
        WHEN minutes < 60 THEN 'under_1h'
        WHEN minutes < 24 * 60 THEN 'under_1d'
        WHEN minutes < 7 * 24 * 60 THEN 'under_7d'
        ELSE 'longer'
    END AS band,
    count(*) AS documents,
    sum(copies - 1)::BIGINT AS extra_rows,
    count(*) FILTER (dates > 1) AS on_several_dates
FROM documents
GROUP BY ALL
