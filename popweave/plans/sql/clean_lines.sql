-- Landed lines trimmed of U+0000..U+0020 at both ends, empty results dropped.
SELECT source_file, byte_offset, t AS value
FROM (SELECT *, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM census_lines)
WHERE t <> ''
