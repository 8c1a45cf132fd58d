-- uses: supply_semester_series
WITH summaries AS (
    SELECT y.area_key, y.series, horizon, count(*) AS n, max(y.semester) AS final,
           arg_min(y.facilities, y.period) AS y1, arg_max(y.facilities, y.period) AS yn,
           quantile_cont(later.facilities - y.facilities, [0.1, 0.9, 0.025, 0.975]) AS changes
    FROM supply_semester_series y
    CROSS JOIN unnest([1, 2, 3]) h(horizon)
    LEFT JOIN supply_semester_series later
        ON later.area_key = y.area_key AND later.series = y.series AND later.period = y.period + horizon
    GROUP BY ALL
)
SELECT area_key, series, horizon,
       (final[:4]::INT + (final[7:]::INT - 1 + horizon) // 2) || '-S' || ((final[7:]::INT - 1 + horizon) % 2 + 1) AS semester,
       yn::DOUBLE AS naive, yn + horizon * (yn - y1) / nullif(n - 1, 0) AS drift,
       yn + changes[1] AS low_80, yn + changes[2] AS high_80, yn + changes[3] AS low_95, yn + changes[4] AS high_95
FROM summaries
