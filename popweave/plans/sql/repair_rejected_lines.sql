-- Every rejected line with its reason and, where a second reading works, its record.
WITH lines AS (
    SELECT * FROM census_lines
), {readings}
SELECT source_file, byte_offset, ingested_at, value, strict_status AS reason,
    repaired_population IS NOT NULL AS repaired,
    CASE WHEN repaired_population IS NOT NULL THEN f[1] END AS state,
    CASE WHEN repaired_population IS NOT NULL THEN f[2] END AS locality,
    repaired_population AS population
FROM readings WHERE strict_status IN ('format', 'number')
