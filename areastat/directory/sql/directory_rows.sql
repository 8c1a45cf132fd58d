-- Every directory row, trimmed and typed, repeats included.
WITH typed AS (
    SELECT id, edicion AS edition, cve_ent AS state_key, trim(cve_mun) AS municipality_code,
           nullif(trim(nom_estab), '') AS name,
           nullif(trim(per_ocu), '') AS staff_band,
           nullif(trim(codigo_act), '') AS activity_code,
           cve_ent || lpad(trim(cve_mun), 3, '0') AS municipality_key,
           municipality_key || nullif(trim(cve_loc), '') || nullif(trim(ageb), '') AS tract_key,
           TRY_CAST(regexp_extract(COLUMNS(['latitud', 'longitud']), '^[ 0-9.eE+-]+$') AS DOUBLE),
           CASE WHEN regexp_full_match(trim(fecha_alta), '[0-9]{4}-[0-9]{2}') AND trim(fecha_alta) >= '0001'
                THEN TRY_CAST(trim(fecha_alta) || '-01' AS DATE) END AS listed_on
    FROM establishments
), care_codes AS (
    SELECT stem || digit AS activity_code, facility_type, sector, is_support
    FROM (VALUES ('62441', 'childcare', true), ('62331', 'elder_home', true), ('62412', 'day_centre', true),
                 ('62311', 'nursing_home', false), ('62321', 'disability_home', false),
                 ('62399', 'welfare_home', false), ('62421', 'community_kitchen', false)
         ) types(stem, facility_type, is_support),
         (VALUES ('1', 'private'), ('2', 'public')) sectors(digit, sector)
)
SELECT * EXCLUDE (latitud, longitud),
       CASE WHEN abs(latitud) <= 90 AND abs(longitud) <= 180 THEN latitud END AS lat,
       CASE WHEN abs(latitud) <= 90 AND abs(longitud) <= 180 THEN longitud END AS lon
FROM typed LEFT JOIN care_codes USING (activity_code)
