-- Every folded name and code of a jurisdiction; names go before equal codes.
spelled AS (
    SELECT nfc_normalize(lower(jurisdiction)) AS state_key, 0 AS rank, jurisdiction, code FROM jurisdictions
    UNION ALL
    SELECT nfc_normalize(lower(code)), 1, jurisdiction, code FROM jurisdictions
), states AS (
    SELECT DISTINCT ON (state_key) state_key, jurisdiction, code FROM spelled ORDER BY state_key, rank, jurisdiction
)
