-- uses: care_facilities
SELECT municipality_key, facility_type,
       count(*) FILTER (sector = 'public') AS public_count,
       count(*) FILTER (sector = 'private') AS private_count,
       count(*) AS total_count,
       is_support,
       row_number() OVER (PARTITION BY municipality_key ORDER BY is_support DESC, count(*) DESC, facility_type)::INT
           AS list_order
FROM care_facilities
GROUP BY municipality_key, facility_type, is_support
