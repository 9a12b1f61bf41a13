WITH moments AS ${moment_values}, closest AS (
    SELECT a.station_name, a.measured_at, a.value AS pm25, b.pollutant, b.value, b.measured_at AS seen_at
    FROM moments AS a JOIN moments AS b
      ON a.station_name = b.station_name
     AND b.measured_at BETWEEN a.measured_at - INTERVAL 30 MINUTES AND a.measured_at + INTERVAL 30 MINUTES
    WHERE a.pollutant = 'pm25'
    QUALIFY row_number() OVER (PARTITION BY a.station_name, a.measured_at, b.pollutant
                               ORDER BY abs(epoch_us(b.measured_at) - epoch_us(a.measured_at)), b.measured_at) = 1
)
SELECT station_name, measured_at, pm25,
       max(value) FILTER (pollutant = 'temperature') AS temperature,
       max(seen_at) FILTER (pollutant = 'temperature') AS temperature_at,
       max(value) FILTER (pollutant = 'humidity') AS humidity,
       max(seen_at) FILTER (pollutant = 'humidity') AS humidity_at,
       max(value) FILTER (pollutant = 'wind_speed') AS wind_speed,
       max(seen_at) FILTER (pollutant = 'wind_speed') AS wind_speed_at
FROM closest GROUP BY ALL
