-- Records whose dense rank within their state is at most two.
SELECT record_id, state, locality, population FROM (
    SELECT *, dense_rank() OVER (PARTITION BY state ORDER BY population DESC NULLS LAST) AS r FROM locality_records
) WHERE r <= 2
