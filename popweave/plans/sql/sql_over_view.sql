-- Records above 999999, numbered by population descending then record id.
SELECT CAST(row_number() OVER (ORDER BY population DESC, record_id) AS BIGINT) AS pos, record_id, state, locality, population
FROM locality_records WHERE population > 999999
