-- What the last day's deliveries changed in the published localities.
WITH {placed_records}, old AS (
    SELECT jurisdiction, name_key, locality, population FROM published WHERE cut = 'old'
), new AS (
    SELECT jurisdiction, name_key, locality, population FROM published WHERE cut = 'new'
)
SELECT jurisdiction, name_key,
    CASE WHEN old.population IS NULL THEN 'added' WHEN new.population IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old.locality AS old_locality, old.population AS old_population, new.locality AS new_locality, new.population AS new_population
FROM old FULL JOIN new USING (jurisdiction, name_key)
WHERE old.population IS DISTINCT FROM new.population OR old.locality IS DISTINCT FROM new.locality
