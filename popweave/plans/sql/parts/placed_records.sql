-- The records of each file's latest delivery, copies once, with their jurisdiction and
-- folded locality: for all lines ("new") and for those loaded before the last day ("old").
cuts AS (
    SELECT 'new' AS cut, NULL AS before
    UNION ALL SELECT 'old', date_trunc('day', max(ingested_at)) FROM census_lines
), seen AS (
    SELECT c.*, cut FROM census_lines c JOIN cuts ON before IS NULL OR c.ingested_at < before
), lines AS (
    SELECT DISTINCT s.* FROM seen s
    JOIN (SELECT cut, source_file, max(ingested_at) AS latest FROM seen GROUP BY ALL) m
      ON s.cut = m.cut AND s.source_file = m.source_file AND s.ingested_at = m.latest
), {readings}, {states}, records AS (
    SELECT cut, source_file, byte_offset, ingested_at,
        CASE WHEN strict_status = 'ok' THEN parts[1] ELSE f[1] END AS state,
        CASE WHEN strict_status = 'ok' THEN parts[2] ELSE f[2] END AS locality,
        CASE WHEN strict_status = 'ok' THEN TRY_CAST(third AS BIGINT) ELSE repaired_population END AS population
    FROM readings WHERE strict_status = 'ok' OR repaired_population IS NOT NULL
), named AS (
    SELECT * REPLACE (regexp_replace(locality, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g') AS locality),
        nfc_normalize(lower(regexp_replace(state, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g'))) AS state_key,
        TRY_CAST(nullif(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS batch_date
    FROM records
), placed AS (
    SELECT *, nfc_normalize(lower(locality)) AS name_key FROM named JOIN states USING (state_key) WHERE locality <> ''
), published AS (
    SELECT * REPLACE (nfc_normalize(locality) AS locality), count(*) OVER (PARTITION BY cut, jurisdiction, name_key) AS records
    FROM placed
    QUALIFY row_number() OVER (
        PARTITION BY cut, jurisdiction, name_key
        ORDER BY batch_date DESC NULLS LAST, ingested_at DESC, source_file DESC, byte_offset DESC) = 1
)
