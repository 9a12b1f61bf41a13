SELECT *
FROM (SELECT n AS temp_pairs, slope AS temp_slope, intercept AS temp_intercept, r2 AS temp_r2
      FROM ${pooled_lines} WHERE predictor = 'temperature')
POSITIONAL JOIN (SELECT count(*) AS wind_pairs, count(DISTINCT station_name) AS wind_stations FROM ${wind_pm25_pairs})
POSITIONAL JOIN (SELECT avg(pm25) AS mean_pm25, max(pm25) AS max_pm25, avg(no2) AS mean_no2, max(no2) AS max_no2,
                        avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
                        avg(wind_speed) AS mean_wind_speed, max(wind_speed) AS max_wind_speed
                 FROM ${wide_readings})
