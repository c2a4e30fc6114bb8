-- Lines of each file's earliest delivery, as written to and read back from text files
-- (the line reader drops a byte-order mark at the start of a file).
SELECT DISTINCT c.source_file AS file, c.byte_offset,
    CASE WHEN c.byte_offset = 0 THEN regexp_replace(c.value, '^\x{FEFF}', '') ELSE c.value END AS value
FROM census_lines c
JOIN (SELECT source_file, min(ingested_at) AS first_at FROM census_lines GROUP BY source_file) m
  ON c.source_file = m.source_file AND c.ingested_at = m.first_at
