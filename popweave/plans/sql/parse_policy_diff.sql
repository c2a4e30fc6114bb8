-- Each line's outcome under the strict, lenient and gated rules.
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
),
stripped AS (
    SELECT *, regexp_replace(value, '(, *)+$', '') AS s FROM classified
), fielded AS (
    SELECT *, CASE WHEN s = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split_regex(s, ', *') END AS f FROM stripped
), lenient AS (
    SELECT *,
        coalesce(f[1], 'N/A') AS l_state,
        coalesce(f[2], 'N/A') AS l_locality,
        coalesce(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END, 0) AS l_population
    FROM fielded
),
gstripped AS (
    SELECT *, regexp_replace(value, ',+$', '') AS gs FROM lenient
), gfielded AS (
    SELECT *, CASE WHEN gs = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(gs, ',') END AS g FROM gstripped
), gated AS (
    SELECT *,
        len(g) >= 3 AS g_kept,
        g[1] AS g_state,
        g[2] AS g_locality,
        coalesce(CASE WHEN regexp_full_match(g[3], '[+-]?[0-9]+') THEN TRY_CAST(g[3] AS BIGINT) END, 0) AS g_population
    FROM gfielded
)
SELECT source_file, byte_offset, value, strict_status,
    CASE WHEN strict_status = 'ok' THEN s_population END AS strict_population,
    l_state AS lenient_state, l_locality AS lenient_locality, l_population AS lenient_population,
    g_kept AS gated_kept, CASE WHEN g_kept THEN g_population END AS gated_population
FROM gated
