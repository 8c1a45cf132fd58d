-- uses: census_totals
SELECT area_key, geo_level, name, TRY_CAST(trunc(COLUMNS(* EXCLUDE (area_key, geo_level, name))) AS BIGINT)
FROM census_totals
