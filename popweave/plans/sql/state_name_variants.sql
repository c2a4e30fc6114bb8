-- Each lenient state string resolved to a listed jurisdiction (exact name,
-- name ignoring case and outer spaces, name in any Unicode form, or code).
WITH stripped AS (
    SELECT *, regexp_replace(value, '(, *)+$', '') AS s FROM census_lines
), fielded AS (
    SELECT *, CASE WHEN s = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split_regex(s, ', *') END AS f FROM stripped
), states AS (
    SELECT coalesce(f[1], 'N/A') AS state, count(*) AS row_count FROM fielded GROUP BY 1
), listed AS (
    SELECT jurisdiction, code, lower(trim(nfc_normalize(jurisdiction), ' ')) AS jkey FROM jurisdictions
), matched AS (
    SELECT st.state, st.row_count, byname.jurisdiction AS by_name, bycode.jurisdiction AS by_code
    FROM states st
    LEFT JOIN listed byname ON lower(trim(nfc_normalize(st.state), ' ')) = byname.jkey
    LEFT JOIN listed bycode ON upper(trim(st.state, ' ')) = bycode.code
)
SELECT state, CAST(row_count AS BIGINT) AS row_count, coalesce(by_name, by_code) AS jurisdiction,
    CASE
        WHEN state = by_name THEN 'exact'
        WHEN lower(trim(state, ' ')) = lower(by_name) THEN 'case_or_space'
        WHEN by_name IS NOT NULL THEN 'unicode_form'
        WHEN by_code IS NOT NULL THEN 'code'
        ELSE 'unmatched'
    END AS match
FROM matched
