SELECT pollutant, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (VALUES ('pm25'), ('no2'), ('temperature'), ('wind_speed')) AS wanted (pollutant)
LEFT JOIN ${moment_values} USING (pollutant)
GROUP BY ALL
