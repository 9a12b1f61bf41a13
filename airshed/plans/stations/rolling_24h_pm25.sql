SELECT *, count(*) OVER last_day AS n_moments, avg(pm25) OVER last_day AS avg_24h, max(pm25) OVER last_day AS max_24h,
       avg(pm25) OVER last_day / 60 * 100 AS risk_score
FROM (SELECT station_name, measured_at, avg(value) AS pm25 FROM ${station_pm25} GROUP BY ALL)
WINDOW last_day AS (PARTITION BY station_name ORDER BY epoch_us(measured_at) RANGE 86399999999 PRECEDING)
