-- Records loaded more than once per state, locality and census year.
SELECT state, locality, census_year, CAST(count(*) AS BIGINT) AS records,
    CAST(count(DISTINCT population) AS BIGINT) AS distinct_populations,
    min(population) AS min_population, max(population) AS max_population
FROM locality_records WHERE state IS NOT NULL AND locality IS NOT NULL
GROUP BY state, locality, census_year HAVING count(*) > 1
