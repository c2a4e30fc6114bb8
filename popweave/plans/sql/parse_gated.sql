-- Records of the lines with at least three fields.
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
SELECT source_file, byte_offset, g_state AS state, g_locality AS locality, g_population AS population
FROM gated WHERE g_kept
