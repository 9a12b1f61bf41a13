WITH last_copies AS (
    FROM measurements WHERE pollutant = 'pm25' AND isfinite(value)
    QUALIFY station_name IS NULL OR measured_at IS NULL OR id = max(id) OVER (PARTITION BY station_name, measured_at)
), copies AS ${zone_pm25_levels}, once AS (
    WITH measurements AS (FROM last_copies) FROM ${zone_pm25_levels}
)
SELECT zone_name, copies.n AS n_all, once.n AS n_distinct, copies.avg_pm25 AS avg_all, once.avg_pm25 AS avg_distinct,
       copies.level AS level_all, once.level AS level_distinct
FROM copies JOIN once USING (zone_name) WHERE copies.n > 0
