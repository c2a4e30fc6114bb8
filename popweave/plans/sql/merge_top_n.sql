-- Merged partial top-five lists equal the top five over all records.
SELECT state, list(struct_pack(pos := CAST(pos AS INTEGER), record_id := record_id, locality := locality, population := population) ORDER BY pos) AS top
FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY population DESC NULLS LAST, locality ASC NULLS LAST, record_id) AS pos
    FROM locality_records
) WHERE pos <= 5 GROUP BY state
