SELECT station_name, measured_at,
       avg(value) FILTER (pollutant = 'humidity') AS humidity, avg(value) FILTER (pollutant = 'pm25') AS pm25,
       count(*) FILTER (pollutant = 'humidity') AS n_humidity, count(*) FILTER (pollutant = 'pm25') AS n_pm25
FROM ${series_readings} GROUP BY ALL HAVING n_humidity > 0 AND n_pm25 > 0
