-- Lines split at every comma, named and typed as state, locality, population.
SELECT source_file, byte_offset, f[1] AS state, f[2] AS locality,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS population
FROM (SELECT *, string_split(value, ',') AS f FROM census_lines)
