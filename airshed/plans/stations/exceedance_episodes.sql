WITH bad_hours AS (
    SELECT station_name, hour, avg(value) AS pm25 FROM ${station_pm25} GROUP BY ALL HAVING avg(value) > 60
), starts AS (
    SELECT station_name, hour AS start_hour FROM bad_hours
    EXCEPT
    SELECT station_name, hour + INTERVAL 1 HOUR FROM bad_hours
)
SELECT starts.station_name, start_hour, max(hour) + INTERVAL 1 HOUR AS end_hour, count(*) AS n_hours,
       avg(pm25) AS avg_pm25, max(pm25) AS peak_pm25, first(hour ORDER BY pm25 DESC, hour) AS peak_hour
FROM bad_hours ASOF JOIN starts ON starts.station_name = bad_hours.station_name AND hour >= start_hour
GROUP BY ALL
