-- One current population per jurisdiction and folded locality.
WITH {placed_records}
SELECT jurisdiction, code, locality, population, batch_date, source_file, byte_offset, records
FROM published WHERE cut = 'new'
