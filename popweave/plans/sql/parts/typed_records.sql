-- The typed records with their folded state and locality.
typed AS (
    SELECT *,
        nfc_normalize(lower(regexp_replace(state, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g'))) AS state_key,
        nfc_normalize(lower(regexp_replace(locality, '^[\x00-\x20\x{A0}\x{FEFF}]+|[\x00-\x20\x{A0}\x{FEFF}]+$', '', 'g'))) AS name_key
    FROM locality_records
)
