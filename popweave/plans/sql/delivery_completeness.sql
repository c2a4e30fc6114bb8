-- Files landed against files announced, per batch date and feed.
WITH landed AS (
    SELECT source_file, min(ingested_at) AS first_at, max(ingested_at) AS last_at FROM census_lines GROUP BY source_file
), announced AS (
    SELECT DISTINCT source_file FROM expected_files
), files AS (
    SELECT coalesce(l.source_file, a.source_file) AS source_file, l.source_file IS NOT NULL AS has_landed,
        a.source_file IS NOT NULL AS was_announced, first_at, last_at
    FROM landed l FULL JOIN announced a ON l.source_file = a.source_file
)
SELECT TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS batch_date,
    nullif(regexp_extract(source_file, '/src=([^/]+)/', 1), '') AS feed,
    count(*) FILTER (was_announced) AS expected_files,
    count(*) FILTER (has_landed) AS landed_files,
    count(*) FILTER (was_announced AND NOT has_landed) AS missing_files,
    count(*) FILTER (has_landed AND NOT was_announced) AS unexpected_files,
    min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at
FROM files GROUP BY ALL
