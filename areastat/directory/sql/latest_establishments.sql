-- uses: directory_rows
SELECT DISTINCT * FROM directory_rows WHERE edition = (SELECT max(edition) FROM directory_rows)
