-- Each zone's mean PM2.5 per clock hour.
SELECT zone_name, date_trunc('hour', measured_at) AS hour_start, avg(value) AS avg_pm25 FROM ${zone_pm25} GROUP BY ALL
