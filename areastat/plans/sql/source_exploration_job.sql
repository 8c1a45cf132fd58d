-- uses: access_variance_split
SELECT area_key AS state_key, supply.*, deserts.*, split.*
FROM census_areas,
     (SELECT count(*) AS facilities, count(*) FILTER (facility_type = 'childcare') AS childcare,
             count(*) FILTER (facility_type = 'elder_home') AS elder_homes,
             count(*) FILTER (facility_type = 'day_centre') AS day_centres
      FROM care_facilities f WHERE f.state_key = area_key) supply,
     (SELECT count(*) AS tracts, count(*) FILTER (child_desert) AS child_deserts,
             count(*) FILTER (elder_desert) AS elder_deserts,
             coalesce(sum(d.elders_60) FILTER (elder_desert), 0)::BIGINT AS elders_in_deserts
      FROM tract_care_deserts d WHERE d.state_key = area_key) deserts,
     (SELECT max(within_pct) FILTER (measure = 'childcare_1km') AS within_pct_childcare,
             max(within_pct) FILTER (measure = 'elder_care_1km') AS within_pct_elder_care
      FROM access_variance_split v WHERE v.state_key = area_key) split
WHERE geo_level = 'state'
