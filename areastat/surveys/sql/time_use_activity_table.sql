-- uses: activity_participation
SELECT * FROM activity_participation
WHERE activity IN ('trab_no_rem_cuid_hog', 'cuid_int_0a5_sin_cp', 'cuid_int_60mas_sin_cp', 'cuid_esp_int_hog_sin_cp')
