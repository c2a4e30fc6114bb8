-- All records numbered by state (nulls first), population descending, record id.
SELECT CAST(row_number() OVER (ORDER BY state ASC NULLS FIRST, population DESC NULLS LAST, record_id) AS BIGINT) AS pos,
    record_id, state, locality, population
FROM locality_records
