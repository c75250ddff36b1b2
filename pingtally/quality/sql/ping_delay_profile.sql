WITH documents AS (
    SELECT date, ended, (epoch_us(submitted) - epoch_us(ended)) / 60e6 AS minutes
    FROM ${migration_rows}
    WHERE side = 'stable'
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY submitted) = 1
)
SELECT
    date,
    CASE
        WHEN minutes IS NULL THEN 'unknown'
        WHEN minutes < 0 THEN 'negative'
        WHEN minutes < 15 THEN 'under_15m'
        WHEN minutes < 60 THEN 'under_1h'
        WHEN minutes < 24 * 60 THEN 'under_1d'
        WHEN minutes < 168 * 60 THEN 'under_7d'
        ELSE 'longer'
    END AS band,
    count(*) AS pings,
    count(*) / sum(count(*)) OVER (PARTITION BY date) AS share,
    count(*) FILTER (ended::DATE < date) AS from_earlier_date
FROM documents
GROUP BY date, band
