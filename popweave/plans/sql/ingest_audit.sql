-- Valid strict records rendered as state,locality,population.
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
SELECT source_file, byte_offset, s_state || ',' || s_locality || ',' || CAST(s_population AS VARCHAR) AS line
FROM classified WHERE strict_status = 'ok'
