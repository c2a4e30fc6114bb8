-- The spaced text rendering of every record.
SELECT coalesce(state, 'null') || ', ' || coalesce(locality, 'null') || ', ' || coalesce(CAST(population AS VARCHAR), 'null') AS line
FROM locality_records
