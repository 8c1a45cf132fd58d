-- uses: care_facilities
SELECT scope AS state_key, kind AS facility_type,
       count(*) FILTER (sector = 'private') AS private_count,
       count(*) FILTER (sector = 'public') AS public_count,
       count(*) AS total_count
FROM care_facilities, unnest([state_key, 'national']) s(scope), unnest([facility_type, 'total']) k(kind)
GROUP BY scope, kind
