-- Dense rank of every record by population within its state.
SELECT record_id, state, locality, population,
    CAST(dense_rank() OVER (PARTITION BY state ORDER BY population DESC NULLS LAST) AS BIGINT) AS rank
FROM locality_records
