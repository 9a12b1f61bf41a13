WITH daily AS (
    SELECT station_name, day, avg(value) AS pm25 FROM ${station_pm25} GROUP BY ALL
), slopes AS (
    SELECT a.station_name, median((b.pm25 - a.pm25) / (b.day - a.day)) AS slope_per_day
    FROM daily AS a JOIN daily AS b ON a.station_name = b.station_name AND a.day < b.day GROUP BY ALL
)
SELECT station_name, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day, slope_per_day
FROM daily LEFT JOIN slopes USING (station_name) GROUP BY ALL
