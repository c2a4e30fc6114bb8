-- Each rejected line (any delivery) with the strict outcome its file's latest
-- delivery now has at the same offset, or 'missing'.
WITH trimmed AS (
    SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM census_lines
), split AS (
    SELECT *, string_split(t, ',') AS parts FROM trimmed
), strict AS (
    SELECT *,
        CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ',') END AS third,
        parts[1] AS s_state,
        parts[2] AS s_locality
    FROM split
), classified AS (
    SELECT *,
        CASE
            WHEN t = '' THEN 'blank'
            WHEN len(parts) < 3 THEN 'format'
            WHEN NOT regexp_full_match(third, '[+-]?[0-9]+') OR TRY_CAST(third AS BIGINT) IS NULL THEN 'number'
            ELSE 'ok'
        END AS strict_status,
        CASE WHEN regexp_full_match(third, '[+-]?[0-9]+') THEN TRY_CAST(third AS BIGINT) END AS s_population
    FROM strict
)
, outcomes AS (
    SELECT DISTINCT source_file, byte_offset, ingested_at, strict_status FROM classified
), latest AS (
    SELECT source_file, max(ingested_at) AS latest_at FROM census_lines GROUP BY source_file
), now AS (
    SELECT o.source_file, o.byte_offset, o.ingested_at AS latest_ingested_at, o.strict_status AS latest_status
    FROM outcomes o JOIN latest l ON o.source_file = l.source_file AND o.ingested_at = l.latest_at
)
SELECT r.source_file, r.byte_offset, r.ingested_at, r.strict_status AS reason,
    coalesce(n.latest_ingested_at, l.latest_at) AS latest_ingested_at,
    coalesce(n.latest_status, 'missing') AS latest_status
FROM outcomes r
JOIN latest l ON r.source_file = l.source_file
LEFT JOIN now n ON r.source_file = n.source_file AND r.byte_offset = n.byte_offset
WHERE r.strict_status IN ('format', 'number')
