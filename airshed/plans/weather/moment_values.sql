-- The mean finite value of each parameter at each station and instant.
SELECT station_name, measured_at, pollutant, avg(value) AS value FROM ${series_readings}
WHERE pollutant IN ('pm25', 'no2', 'temperature', 'humidity', 'wind_speed', 'pressure') GROUP BY ALL
