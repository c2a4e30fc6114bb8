-- Records more than twice the median of their locality, or less than half of it.
WITH {placed_records}, known AS (
    SELECT *, count(*) OVER place AS records
    FROM placed WHERE cut = 'new'
    WINDOW place AS (PARTITION BY jurisdiction, name_key)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY jurisdiction, name_key ORDER BY population) AS pos FROM known WHERE records >= 3
), medians AS (
    SELECT jurisdiction, name_key, population AS median_population FROM ranked WHERE pos = (records + 1) // 2
)
SELECT source_file, byte_offset, ingested_at, jurisdiction, name_key, population, median_population, records
FROM ranked JOIN medians USING (jurisdiction, name_key)
WHERE population::HUGEINT > 2 * median_population::HUGEINT OR 2 * population::HUGEINT < median_population::HUGEINT
