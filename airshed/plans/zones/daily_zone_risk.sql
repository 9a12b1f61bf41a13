WITH rated AS (
    SELECT *, avg_pm25 / 60 * 100 AS risk_score, ${pm25_level} AS level
    FROM (SELECT zone_name, measured_at::DATE AS day, count(*) AS n_readings, avg(value) AS avg_pm25,
                 max(value) AS max_pm25
          FROM ${zone_pm25} GROUP BY ALL)
)
SELECT today.*, yesterday.level AS previous_level
FROM rated AS today
LEFT JOIN rated AS yesterday ON yesterday.zone_name = today.zone_name AND yesterday.day = today.day - 1
