-- Figures per census year, with the years between two figures on a straight line.
WITH {states}, {typed_records}, years AS (
    SELECT DISTINCT census_year FROM locality_records
), figures AS (
    SELECT jurisdiction, name_key, census_year AS y, population AS p FROM typed JOIN states USING (state_key)
    WHERE population >= 0 AND name_key <> ''
    QUALIFY row_number() OVER (PARTITION BY jurisdiction, name_key, census_year ORDER BY loaded_at DESC, record_id DESC) = 1
), spans AS (
    SELECT *, lead(y) OVER place AS next_y, lead(p) OVER place AS next_p FROM figures
    WINDOW place AS (PARTITION BY jurisdiction, name_key ORDER BY y)
)
SELECT jurisdiction, name_key, census_year,
    CASE WHEN census_year = y THEN p::DOUBLE ELSE p + (next_p::DOUBLE - p) / (next_y - y) * (census_year - y) END AS population,
    census_year > y AS estimated
FROM spans JOIN years ON census_year = y OR (census_year > y AND census_year < next_y)
