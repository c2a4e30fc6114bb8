-- Every record's versions: loads in a row with one population.
WITH loads AS (
    SELECT state, locality, census_year, loaded_at, population FROM locality_records
    WHERE state IS NOT NULL AND locality IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, locality, census_year, loaded_at ORDER BY record_id DESC) = 1
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY state, locality, census_year ORDER BY loaded_at)
        - row_number() OVER (PARTITION BY state, locality, census_year, population ORDER BY loaded_at) AS run
    FROM loads
), versions AS (
    SELECT state, locality, census_year, population, min(loaded_at) AS valid_from, count(*) AS loads
    FROM numbered GROUP BY state, locality, census_year, population, run
)
SELECT state, locality, census_year, valid_from,
    lead(valid_from) OVER (PARTITION BY state, locality, census_year ORDER BY valid_from) AS valid_to, population, loads
FROM versions
