WITH daily AS (
    SELECT station_name, day, avg(value) AS avg_pm25, arg_max(lon, id) AS lon, arg_max(lat, id) AS lat
    FROM ${city_readings}
    WHERE pollutant = 'pm25' AND isfinite(value) AND value >= 0 AND station_name IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
), closest AS (
    SELECT a.station_name, a.day, a.avg_pm25, b.avg_pm25 AS theirs, ${great_circle_km} AS km
    FROM daily AS a LEFT JOIN daily AS b ON a.day = b.day AND a.station_name != b.station_name
    QUALIFY row_number() OVER (PARTITION BY a.station_name, a.day ORDER BY km, b.station_name) <= 5
)
SELECT *, avg_pm25 / nullif(neighbour_median, 0) AS ratio
FROM (SELECT station_name, day, avg_pm25, count(theirs)::INT AS n_neighbours, max(km) AS farthest_km,
             median(theirs) AS neighbour_median
      FROM closest GROUP BY ALL)
