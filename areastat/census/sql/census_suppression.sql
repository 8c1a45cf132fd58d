SELECT entidad AS state_key, measure, count(*) AS tracts,
       count(*) FILTER (trim(cell) = '*') AS withheld,
       count(*) FILTER (trim(cell) = 'N/D') AS not_available,
       count(TRY_CAST(regexp_extract(cell, '^[ 0-9.eE+-]+$') AS DOUBLE)) AS usable,
       tracts - withheld - not_available - usable AS other_missing
FROM census UNPIVOT INCLUDE NULLS (
    cell FOR measure IN (COLUMNS(* EXCLUDE (entidad, nom_ent, mun, nom_mun, loc, nom_loc, ageb, mza)))
)
WHERE nom_loc = 'Total AGEB urbana'
GROUP BY entidad, measure
