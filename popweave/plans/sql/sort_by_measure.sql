-- All records numbered by population descending, nulls last, then record id.
SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, record_id) AS BIGINT) AS pos, record_id, state, locality, population
FROM locality_records
