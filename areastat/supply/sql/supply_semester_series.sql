-- uses: supply_by_edition
WITH editions AS (
    SELECT DISTINCT edition, semester AS own FROM supply_by_edition
), semesters AS (
    SELECT year::VARCHAR || half AS semester
    FROM range(1000, 10000) y(year), unnest(['-S1', '-S2']) h(half)
    WHERE semester BETWEEN (SELECT min(own) FROM editions) AND (SELECT max(own) FROM editions)
), calendar AS (
    SELECT semester, row_number() OVER (ORDER BY semester)::INT AS period, max(edition) AS edition,
           max(own) != semester AS filled
    FROM semesters JOIN editions ON own <= semester
    GROUP BY semester
)
SELECT area_key, series, calendar.semester, period, edition, facilities, filled
FROM calendar JOIN supply_by_edition USING (edition)
