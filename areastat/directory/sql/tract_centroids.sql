-- uses: latest_establishments
SELECT tract_key, count(*) AS points, median(lat) AS lat, median(lon) AS lon
FROM latest_establishments
WHERE tract_key IS NOT NULL AND lat IS NOT NULL
GROUP BY tract_key
