WITH marked AS (
    SELECT station_name, measured_at,
           measured_at > lag(measured_at) OVER (PARTITION BY station_name ORDER BY measured_at) + INTERVAL 3 HOURS
               AS after_gap
    FROM measurements WHERE station_name IS NOT NULL AND measured_at IS NOT NULL
)
SELECT station_name, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_name ORDER BY measured_at) AS gaps FROM marked)
GROUP BY station_name, gaps
