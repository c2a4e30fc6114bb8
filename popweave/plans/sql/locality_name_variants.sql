-- Spellings of localities that differ in Unicode form, case or outer spaces only.
WITH {states}, {typed_records}, lenient AS (
    SELECT source_file, string_split(rtrim(regexp_replace(value, ', +', ',', 'g'), ','), ',') AS parts,
        rtrim(regexp_replace(value, ', +', ',', 'g'), ',') = '' AND value <> '' AS nothing
    FROM census_lines
), names AS (
    SELECT CASE WHEN nothing THEN 'N/A' ELSE coalesce(parts[1], 'N/A') END AS state,
        CASE WHEN nothing THEN 'N/A' ELSE coalesce(parts[2], 'N/A') END AS locality,
        CASE WHEN contains(source_file, 'src=') THEN regexp_extract(source_file, 'src=([^/]*)', 1) END AS feed
    FROM lenient
    UNION ALL
    SELECT state, locality, 'typed records' FROM locality_records WHERE state IS NOT NULL AND locality IS NOT NULL
), folded AS (
    SELECT locality, feed,
        nfc_normalize(lower(regexp_replace(state, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g'))) AS state_key,
        nfc_normalize(lower(regexp_replace(locality, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g'))) AS name_key
    FROM names
), resolved AS (
    SELECT coalesce(jurisdiction, state_key) AS state, name_key, locality, feed, count(*) AS rows
    FROM folded LEFT JOIN states USING (state_key) GROUP BY ALL
)
SELECT state, name_key, locality, feed, rows FROM resolved
WHERE (state, name_key) IN (SELECT (state, name_key) FROM resolved GROUP BY state, name_key HAVING count(DISTINCT locality) > 1)
