-- Localities with a known population and their total per listed
-- jurisdiction and census year, from the latest version of each record. A state
-- counts for a jurisdiction by its name in any case and Unicode form, or its code.
WITH listed AS (
    SELECT jurisdiction, code, lower(trim(nfc_normalize(jurisdiction), ' ')) AS jkey FROM jurisdictions
), named AS (
    SELECT r.*, coalesce(byname.jurisdiction, bycode.jurisdiction) AS listed_state
    FROM locality_records r
    LEFT JOIN listed byname ON lower(trim(nfc_normalize(r.state), ' ')) = byname.jkey
    LEFT JOIN listed bycode ON upper(trim(r.state, ' ')) = bycode.code
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY listed_state, locality, census_year ORDER BY loaded_at DESC, record_id DESC) AS r
        FROM named WHERE listed_state IS NOT NULL AND locality IS NOT NULL
    ) WHERE r = 1
)
SELECT j.jurisdiction, j.code, l.census_year, CAST(count(*) AS BIGINT) AS localities, CAST(sum(l.population) AS BIGINT) AS population
FROM latest l JOIN jurisdictions j ON l.listed_state = j.jurisdiction
WHERE l.population IS NOT NULL
GROUP BY j.jurisdiction, j.code, l.census_year
