SELECT least(floor(wind_speed), 10)::INT AS wind_class, count(*) AS n_pairs, count(DISTINCT station_name) AS n_stations,
       avg(pm25) AS avg_pm25, median(pm25) AS median_pm25, avg(ratio) AS avg_ratio
FROM (SELECT *, pm25 / nullif(avg(pm25) OVER (PARTITION BY station_name), 0) AS ratio
      FROM ${wind_pm25_pairs} WHERE wind_speed >= 0 AND pm25 >= 0)
GROUP BY ALL
