WITH station_days AS (
    SELECT zone_name, station_name, measured_at::DATE AS day, avg(value) AS mean, count(*) AS n
    FROM ${zone_pm25} WHERE station_name IS NOT NULL GROUP BY ALL
), by_day AS (
    SELECT zone_name, count(*) AS n_days, avg(mean) AS avg_pm25
    FROM (SELECT zone_name, day, avg(mean) AS mean FROM station_days GROUP BY ALL) GROUP BY ALL
), by_station AS (
    SELECT zone_name, count(*) AS n_stations, max(n) / sum(n) AS busiest_share, sum(total) / sum(n) AS pooled_pm25
    FROM (SELECT zone_name, station_name, sum(n) AS n, sum(n * mean) AS total FROM station_days GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, avg_pm25 / 60 * 100 AS risk_score, ${pm25_level} AS level FROM by_station JOIN by_day USING (zone_name)
