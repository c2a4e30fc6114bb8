-- Landed rows stored more than once, with their copies.
SELECT source_file, byte_offset, ingested_at, value, CAST(count(*) AS BIGINT) AS copies
FROM census_lines GROUP BY ALL HAVING count(*) > 1
