-- Each series' hourly means, with the next one and the number of missing hours before that.
SELECT *, lead(mean) OVER series AS next_mean, date_diff('hour', hour, lead(hour) OVER series) - 1 AS gap
FROM (SELECT station_name, pollutant, hour, avg(value) AS mean, count(*) AS n FROM ${series_readings} GROUP BY ALL)
WINDOW series AS (PARTITION BY station_name, pollutant ORDER BY hour)
