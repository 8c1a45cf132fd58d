-- uses: tract_centroids, care_facilities
SELECT c.tract_key, c.lat, c.lon,
       count(*) FILTER (facility_type = 'childcare') AS childcare_1km,
       count(*) FILTER (facility_type IN ('elder_home', 'day_centre')) AS elder_care_1km,
       count(*) FILTER (is_support) AS support_1km
FROM tract_centroids c
LEFT JOIN care_facilities f
    ON f.lat IS NOT NULL AND 2 * 6371 * asin(sqrt(least(1,
           sin(radians(f.lat - c.lat) / 2) ^ 2
           + cos(radians(c.lat)) * cos(radians(f.lat)) * sin(radians(f.lon - c.lon) / 2) ^ 2))) <= 1
GROUP BY ALL
