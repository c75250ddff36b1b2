-- The earliest live row of each completed date and document that the stable table lacks.
WITH pings AS ${migration_rows}
SELECT live.*
FROM (SELECT * FROM pings WHERE side = 'live' AND date < '2020-02-09') AS live
ANTI JOIN (SELECT * FROM pings WHERE side = 'stable') AS stable USING (date, document_id)
QUALIFY row_number() OVER (PARTITION BY date, document_id ORDER BY submitted) = 1
