-- uses: supply_semester_series
WITH errors AS (
    SELECT area_key, series, method, target.period - origin.period AS horizon, target.facilities AS actual,
           origin.facilities + slope * horizon * (origin.facilities - opening.facilities) / (origin.period - 1) - actual
               AS error
    FROM supply_semester_series origin
    JOIN supply_semester_series opening USING (area_key, series)
    JOIN supply_semester_series target USING (area_key, series)
    CROSS JOIN (VALUES ('naive', 0), ('drift', 1)) m(method, slope)
    WHERE opening.period = 1 AND origin.period >= 12 AND target.period - origin.period IN (1, 3)
)
SELECT area_key, series, method, horizon, count(*)::INT AS evaluations,
       100 * avg(abs(error) / nullif(actual, 0)) AS mape, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors
GROUP BY ALL
