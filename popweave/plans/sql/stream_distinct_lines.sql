-- One row per distinct landed line (file, offset and delivery).
SELECT DISTINCT source_file, byte_offset, ingested_at, value FROM census_lines
