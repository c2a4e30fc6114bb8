-- Each record in both unquoted text formats, nulls written as 'null'.
SELECT record_id,
    coalesce(state, 'null') || ',' || coalesce(locality, 'null') || ',' || coalesce(CAST(population AS VARCHAR), 'null') AS line_plain,
    coalesce(state, 'null') || ', ' || coalesce(locality, 'null') || ', ' || coalesce(CAST(population AS VARCHAR), 'null') AS line_spaced
FROM locality_records
