WITH used AS (
    SELECT *, date_trunc('hour', measured_at) AS hour FROM measurements
    WHERE isfinite(value) AND value >= 0 AND station_name IS NOT NULL AND measured_at IS NOT NULL
), observations AS (
    SELECT station_name, value, pm25,
           CASE WHEN value = 0 THEN -1
                WHEN direction_deg BETWEEN 0 AND 360 THEN floor((direction_deg + 11.25) / 22.5)::INT % 16 END AS sector
    FROM used
    JOIN (SELECT station_name, hour, avg(value) AS pm25 FROM used WHERE pollutant = 'pm25' GROUP BY ALL)
        USING (station_name, hour)
    LEFT JOIN wind_directions ON id = measurement_id
    WHERE pollutant = 'wind_speed'
)
SELECT station_name, sector, count(*) AS n_observations, count(*) / sum(count(*)) OVER station AS frequency,
       avg(value) AS avg_wind, avg(pm25) AS avg_pm25, avg((pm25 > 60)::INT) AS share_over,
       sum(pm25) / nullif(sum(sum(pm25)) OVER station, 0) AS pm25_share
FROM observations WHERE sector IS NOT NULL GROUP BY station_name, sector
WINDOW station AS (PARTITION BY station_name)
