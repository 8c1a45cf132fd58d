-- uses: supply_by_edition
SELECT area_key, series, a.edition AS first_edition, z.edition AS latest_edition,
       a.facilities AS first_supply, z.facilities AS latest_supply,
       100 * (latest_supply - first_supply) / nullif(first_supply, 0) AS change_pct
FROM supply_by_edition a JOIN supply_by_edition z USING (area_key, series)
WHERE a.edition = (SELECT min(edicion) FROM establishments) AND z.edition = (SELECT max(edicion) FROM establishments)
