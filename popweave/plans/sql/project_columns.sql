-- The record columns in report order.
SELECT state, locality, population FROM locality_records
