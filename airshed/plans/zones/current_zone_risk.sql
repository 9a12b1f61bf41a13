WITH newest AS (
    SELECT id FROM ${station_pm25}
    QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY measured_at DESC, id DESC) = 1
        AND measured_at > max(measured_at) OVER () - INTERVAL 24 HOURS
)
SELECT *, avg_pm25 / 60 * 100 AS risk_score, ${pm25_level} AS level
FROM (SELECT zone_name, count(DISTINCT station_name) AS n_stations, avg(value) AS avg_pm25,
             max(measured_at) AS newest_at
      FROM ${zone_pm25} JOIN newest USING (id) GROUP BY ALL)
