-- Each state's top five records as rows.
SELECT state, CAST(pos AS INTEGER) AS pos, record_id, locality, population FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY population DESC NULLS LAST, locality ASC NULLS LAST, record_id) AS pos
    FROM locality_records
) WHERE pos <= 5
