WITH last_copies AS (
    FROM ${series_readings} QUALIFY id = max(id) OVER (PARTITION BY station_name, pollutant, measured_at)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_name, pollutant ORDER BY measured_at)
              - row_number() OVER (PARTITION BY station_name, pollutant, value ORDER BY measured_at) AS run
    FROM last_copies
)
SELECT station_name, pollutant, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS n_readings, value
FROM numbered GROUP BY station_name, pollutant, value, run
HAVING n_readings >= 6 AND ended_at >= started_at + INTERVAL 3 HOURS
