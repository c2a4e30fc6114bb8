-- The stored typed records table: every line as a lenient record.
WITH stripped AS (
    SELECT *, regexp_replace(value, '(, *)+$', '') AS s FROM census_lines
), fielded AS (
    SELECT *, CASE WHEN s = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split_regex(s, ', *') END AS f FROM stripped
), lenient AS (
    SELECT *,
        coalesce(f[1], 'N/A') AS l_state,
        coalesce(f[2], 'N/A') AS l_locality,
        coalesce(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END, 0) AS l_population
    FROM fielded
)
SELECT source_file, byte_offset, l_state AS state, l_locality AS locality, l_population AS population FROM lenient
