SELECT station_name, measured_at,
       max(value) FILTER (pollutant = 'pm25') AS pm25,
       max(value) FILTER (pollutant = 'no2') AS no2,
       max(value) FILTER (pollutant = 'temperature') AS temperature,
       max(value) FILTER (pollutant = 'humidity') AS humidity,
       max(value) FILTER (pollutant = 'wind_speed') AS wind_speed,
       max(value) FILTER (pollutant = 'pressure') AS pressure
FROM ${moment_values} GROUP BY ALL
