-- Each locality's latest known population per census year and its change
-- since the previous census year with a known population.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY state, locality, census_year ORDER BY loaded_at DESC, record_id DESC) AS r
        FROM locality_records WHERE state IS NOT NULL AND locality IS NOT NULL
    ) WHERE r = 1 AND population IS NOT NULL
)
SELECT state, locality, census_year, population,
    lag(census_year) OVER (PARTITION BY state, locality ORDER BY census_year) AS previous_year,
    population - lag(population) OVER (PARTITION BY state, locality ORDER BY census_year) AS change
FROM latest
