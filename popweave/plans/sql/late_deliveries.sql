-- Deliveries loaded more than a day after the batch date in their path.
WITH d AS (
    SELECT source_file, ingested_at, CAST(count(*) AS BIGINT) AS lines,
        CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS batch_date
    FROM census_lines GROUP BY source_file, ingested_at
), l AS (
    SELECT *, epoch_us(ingested_at) - CAST(epoch(CAST(batch_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS late_us FROM d
)
SELECT source_file, ingested_at, batch_date, CAST(floor(late_us / 3600000000) AS BIGINT) AS lateness_hours, lines
FROM l WHERE late_us > 86400000000
