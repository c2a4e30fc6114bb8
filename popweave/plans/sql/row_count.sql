-- Number of landed lines.
SELECT CAST(count(*) AS BIGINT) AS row_count FROM census_lines
