-- uses: care_facilities
SELECT state_key, facility_type,
       count(*) FILTER (staff_band = '0 a 5 personas') AS staff_0_5,
       count(*) FILTER (staff_band = '6 a 10 personas') AS staff_6_10,
       count(*) FILTER (staff_band = '11 a 30 personas') AS staff_11_30,
       count(*) FILTER (staff_band = '31 a 50 personas') AS staff_31_50,
       count(*) FILTER (staff_band = '51 a 100 personas') AS staff_51_100,
       count(*) FILTER (staff_band = '101 a 250 personas') AS staff_101_250,
       count(*) FILTER (staff_band = '251 y más personas') AS staff_251_up,
       100 * (staff_0_5 + staff_6_10)
           / nullif(staff_0_5 + staff_6_10 + staff_11_30 + staff_31_50 + staff_51_100 + staff_101_250 + staff_251_up, 0)
           AS pct_small
FROM care_facilities
GROUP BY state_key, facility_type
