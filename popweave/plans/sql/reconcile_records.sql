-- Published populations against the latest typed figure of each locality.
WITH {placed_records}, {typed_records}, figures AS (
    SELECT jurisdiction, name_key, population, census_year FROM typed JOIN states USING (state_key)
    WHERE population IS NOT NULL AND name_key <> ''
    QUALIFY row_number() OVER (PARTITION BY jurisdiction, name_key ORDER BY census_year DESC, loaded_at DESC, record_id DESC) = 1
), lines_side AS (
    SELECT jurisdiction, name_key, population FROM published WHERE cut = 'new'
)
SELECT jurisdiction, name_key, l.population AS line_population, r.population AS record_population, census_year,
    CASE WHEN r.population IS NULL THEN 'lines_only' WHEN l.population IS NULL THEN 'records_only'
         WHEN l.population = r.population THEN 'equal' ELSE 'different' END AS status
FROM lines_side l FULL JOIN figures r USING (jurisdiction, name_key)
