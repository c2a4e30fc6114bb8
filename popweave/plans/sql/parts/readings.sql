-- Each line of "lines" read by the strict parse and, for lines it rejects, once more
-- with quoted fields, thousands separators, padding and extra fields allowed.
trimmed AS (
    SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM lines
), split AS (
    SELECT *, string_split(t, ',') AS parts FROM trimmed
), strict AS (
    SELECT *, CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], ',') END AS third FROM split
), classified AS (
    SELECT *,
        CASE
            WHEN t = '' THEN 'blank'
            WHEN len(parts) < 3 THEN 'format'
            WHEN NOT regexp_full_match(third, '[+-]?[0-9]+') OR TRY_CAST(third AS BIGINT) IS NULL THEN 'number'
            ELSE 'ok'
        END AS strict_status,
        replace('^(F),(F),(F)(?:,F)*$', 'F', '(?:[ \t]*"[^"]*(?:""[^"]*)*"[ \t]*|[ \t]*(?:[^", \t][^,]*)?)') AS pattern
    FROM strict
), fields AS (
    SELECT *,
        CASE WHEN strict_status IN ('format', 'number') AND regexp_matches(t, pattern)
             THEN list_transform(
                 [regexp_extract(t, pattern, 1), regexp_extract(t, pattern, 2), regexp_extract(t, pattern, 3)],
                 lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) END AS bare
    FROM classified
), unquoted AS (
    SELECT *, list_transform(bare, lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS f FROM fields
), readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)')
             THEN TRY_CAST(replace(f[3], ',', '') AS BIGINT) END AS repaired_population
    FROM unquoted
)
