WITH RECURSIVE used AS (
    SELECT *, date_trunc('hour', measured_at) AS hour FROM ${city_readings}
    WHERE isfinite(value) AND value >= 0 AND measured_at IS NOT NULL
), winds AS (
    SELECT hour, avg(value * sin(radians(direction_deg))) AS east, avg(value * cos(radians(direction_deg))) AS north
    FROM used JOIN wind_directions ON id = measurement_id
    WHERE pollutant = 'wind_speed' AND direction_deg BETWEEN 0 AND 360 GROUP BY hour
), steps AS (
    SELECT row_number() OVER () AS trace, avg(value) AS pm25, 0 AS step, hour + INTERVAL 1 HOUR AS time, lon, lat
    FROM used WHERE pollutant = 'pm25' GROUP BY lon, lat, hour
    UNION ALL
    SELECT trace, pm25, step + 1, time - INTERVAL 10 MINUTE, lon + east * 600 / 108345 AS x, lat + north * 600 / 111195 AS y
    FROM steps JOIN winds ON hour = date_trunc('hour', time - INTERVAL 10 MINUTE)
    WHERE step < 18 AND x BETWEEN 80.1 AND 80.35 AND y BETWEEN 12.8 AND 13.2
)
SELECT floor(lon * 128)::INT AS cell_x, floor(lat * 128)::INT AS cell_y, count(*) AS n_steps,
       count(DISTINCT trace) AS n_traces, avg(pm25) AS avg_pm25
FROM steps WHERE step > 0 GROUP BY ALL
