-- The rows of the time-use survey that carry weight, trimmed and typed.
WITH typed AS (
    SELECT llaveper, llavehog, cve_ent AS state_key, est_dis, upm_dis,
           nullif(trim(COLUMNS(['sexo', 'cond_aee', 'tloc', 'niv'])), ''),
           TRY_CAST(regexp_extract(COLUMNS('^(edad|gra|fac_per|activ_.*|trab_.*|cuid_.*)$'), '^[ 0-9.eE+-]+$') AS DOUBLE)
    FROM time_use
)
SELECT *, fac_per AS weight, CASE sexo WHEN '2' THEN 'women' WHEN '1' THEN 'men' END AS sex,
       CASE WHEN niv = '02' THEN 0 WHEN niv = '03' THEN 6 WHEN niv IN ('04', '05', '06') THEN 9
            WHEN niv IN ('07', '08') THEN 12 WHEN niv IN ('09', '10') THEN 16 WHEN niv = '11' THEN 18 END AS base_years,
       CASE WHEN niv IN ('00', '01') THEN 0
            WHEN base_years IS NOT NULL THEN least(22, base_years + coalesce(gra, 0)) END AS school_years
FROM typed
WHERE fac_per > 0
