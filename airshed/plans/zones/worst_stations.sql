SELECT zone_name, (row_number() OVER (PARTITION BY zone_name ORDER BY avg_pm25 DESC, station_name))::INT AS place,
       station_name, n_readings, avg_pm25
FROM (SELECT zone_name, station_name, count(*) AS n_readings, avg(value) AS avg_pm25
      FROM ${zone_pm25} WHERE station_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
