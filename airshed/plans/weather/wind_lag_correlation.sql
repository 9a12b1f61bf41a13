WITH hourly AS (
    SELECT station_name, pollutant, hour, avg(value) AS mean FROM ${series_readings} WHERE value >= 0 GROUP BY ALL
), pm25 AS (
    SELECT station_name, lag_hours, hour - to_hours(lag_hours) AS hour, mean AS y
    FROM (SELECT *, unnest(range(13))::INT AS lag_hours FROM hourly WHERE pollutant = 'pm25')
), wind AS (
    SELECT station_name, hour, mean AS x FROM hourly WHERE pollutant = 'wind_speed'
)
SELECT station_name, lag_hours, count(*) AS n,
       CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END
           AS correlation
FROM pm25 JOIN wind USING (station_name, hour) GROUP BY ALL
