-- Rows per state; a clustered state sits in one partition.
SELECT state, CAST(count(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partition_count FROM locality_records GROUP BY state
