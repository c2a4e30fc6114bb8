-- Per pair of feeds: places both have figures for, and how the figures compare.
WITH {placed_records}, figures AS (
    SELECT jurisdiction, name_key, population, regexp_extract(source_file, 'src=([^/]*)', 1) AS feed
    FROM placed WHERE cut = 'new' AND contains(source_file, 'src=')
    QUALIFY row_number() OVER (
        PARTITION BY jurisdiction, name_key, regexp_extract(source_file, 'src=([^/]*)', 1)
        ORDER BY batch_date DESC NULLS LAST, ingested_at DESC, source_file DESC, byte_offset DESC) = 1
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared_localities,
    count_if(a.population = b.population) AS equal_populations,
    count_if(a.population > b.population) AS a_higher,
    count_if(a.population < b.population) AS b_higher
FROM figures a JOIN figures b ON a.jurisdiction = b.jurisdiction AND a.name_key = b.name_key AND a.feed < b.feed
GROUP BY a.feed, b.feed
