-- The first twenty records by population.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, record_id) AS BIGINT) AS pos, record_id, state, locality, population
    FROM locality_records
) WHERE pos <= 20
