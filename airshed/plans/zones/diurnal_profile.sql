SELECT zone_name, hour(hour_start)::INT AS hour_of_day, count(*) AS n_days, avg(avg_pm25) AS avg_pm25,
       median(avg_pm25) AS median_pm25, avg((avg_pm25 > 60)::INT) AS share_over
FROM ${zone_hours} GROUP BY ALL
