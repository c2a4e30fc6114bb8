-- The status of every file announced or landed.
WITH trimmed AS (
    SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM (SELECT DISTINCT * FROM census_lines)
), classified AS (
    SELECT *, string_split(t, ',') AS parts, array_to_string(string_split(t, ',')[3:], ',') AS third FROM trimmed
), files AS (
    SELECT source_file, count(DISTINCT ingested_at) AS deliveries, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM census_lines GROUP BY source_file
), outcomes AS (
    SELECT source_file, count(*) AS lines,
        count_if(len(parts) >= 3 AND regexp_full_match(third, '[+-]?[0-9]+') AND TRY_CAST(third AS BIGINT) IS NOT NULL) AS emitted_records,
        count_if(t <> '') AS not_blank
    FROM classified JOIN files USING (source_file) WHERE ingested_at = last_ingested_at GROUP BY source_file
), announced AS (
    SELECT DISTINCT source_file, true AS announced FROM expected_files
)
SELECT source_file, coalesce(announced, false) AS announced, coalesce(deliveries, 0) AS deliveries, first_ingested_at, last_ingested_at,
    coalesce(lines, 0) AS lines, coalesce(emitted_records, 0) AS emitted_records, coalesce(not_blank - emitted_records, 0) AS rejected_lines
FROM files JOIN outcomes USING (source_file) FULL JOIN announced USING (source_file)
