-- Files delivered more than once and their changed offsets.
WITH d AS (
    SELECT source_file, count(DISTINCT ingested_at) AS deliveries, min(ingested_at) AS first_ingested_at,
        max(ingested_at) AS last_ingested_at
    FROM census_lines GROUP BY source_file HAVING count(DISTINCT ingested_at) > 1
), o AS (
    SELECT c.source_file, c.byte_offset, count(DISTINCT c.ingested_at) AS held_by, count(DISTINCT c.value) AS texts
    FROM census_lines c JOIN d USING (source_file) GROUP BY c.source_file, c.byte_offset
)
SELECT d.source_file, CAST(d.deliveries AS BIGINT) AS deliveries, d.first_ingested_at, d.last_ingested_at,
    CAST(count_if(o.texts > 1 OR o.held_by < d.deliveries) AS BIGINT) AS changed_lines
FROM d JOIN o USING (source_file) GROUP BY ALL
