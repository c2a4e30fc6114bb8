-- The top-N report's written lines read back with the lenient rule.
WITH gstripped AS (
    SELECT *, regexp_replace(value, ',+$', '') AS gs FROM census_lines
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
, written AS (
    SELECT g_state || ', ' || g_locality || ', ' || CAST(g_population AS VARCHAR) AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY g_state ORDER BY g_population DESC, g_locality) AS pos
        FROM gated WHERE g_kept
    ) WHERE pos <= 5
), stripped AS (
    SELECT *, regexp_replace(value, '(, *)+$', '') AS s FROM written
), fielded AS (
    SELECT *, CASE WHEN s = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split_regex(s, ', *') END AS f FROM stripped
)
SELECT coalesce(f[1], 'N/A') AS state, coalesce(f[2], 'N/A') AS locality,
    coalesce(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END, 0) AS population
FROM fielded
