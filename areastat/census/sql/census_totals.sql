-- The total rows of states, municipalities and tracts, with every measure as a number.
SELECT CASE nom_loc WHEN 'Total de la entidad' THEN 'state' WHEN 'Total del municipio' THEN 'municipality'
                    WHEN 'Total AGEB urbana' THEN 'tract' END AS geo_level,
       CASE geo_level WHEN 'state' THEN entidad WHEN 'municipality' THEN entidad || mun
                      ELSE entidad || mun || loc || ageb END AS area_key,
       nullif(trim(CASE geo_level WHEN 'state' THEN nom_ent ELSE nom_mun END), '') AS name,
       TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (entidad, nom_ent, mun, nom_mun, loc, nom_loc, ageb, mza)),
                               '^[ 0-9.eE+-]+$') AS DOUBLE)
FROM census
WHERE geo_level IS NOT NULL
