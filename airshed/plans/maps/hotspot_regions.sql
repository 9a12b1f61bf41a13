WITH RECURSIVE hot AS (
    SELECT day, floor(lon * 128)::INT AS cell_x, floor(lat * 128)::INT AS cell_y, avg(value) AS avg_pm25
    FROM ${city_readings} WHERE pollutant = 'pm25' AND isfinite(value) AND value >= 0 AND day IS NOT NULL
    GROUP BY ALL HAVING avg(value) > 60
), reached AS (
    SELECT *, cell_x AS x, cell_y AS y, avg_pm25 AS mean FROM hot
    UNION
    SELECT reached.* REPLACE (hot.cell_x AS x, hot.cell_y AS y, hot.avg_pm25 AS mean)
    FROM reached JOIN hot ON hot.day = reached.day AND abs(hot.cell_x - x) <= 1 AND abs(hot.cell_y - y) <= 1
)
SELECT day, cell_x, cell_y, avg_pm25, min(x) AS region_x, first(y ORDER BY x, y) AS region_y,
       count(*) AS region_cells, max(mean) AS region_peak
FROM reached GROUP BY ALL
