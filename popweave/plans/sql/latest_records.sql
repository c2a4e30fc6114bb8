-- The latest loaded row of each state, locality and census year.
SELECT record_id, state, locality, population, census_year, kind, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY state, locality, census_year ORDER BY loaded_at DESC, record_id DESC) AS r
    FROM locality_records WHERE state IS NOT NULL AND locality IS NOT NULL
) WHERE r = 1
