SELECT zone_name, window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS n_readings,
       avg(value) AS avg_pm25, max(value) AS max_pm25, avg(value) / 60 * 100 AS risk_score
FROM (SELECT *, date_trunc('hour', measured_at) - to_hours(unnest(range(24))) AS window_start FROM ${zone_pm25})
GROUP BY ALL
