WITH sources AS (
    SELECT day, lon, lat, avg(value) AS value FROM ${city_readings}
    WHERE pollutant = 'pm25' AND isfinite(value) AND value >= 0 AND day IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT *, 80.105::DOUBLE + 0.01::DOUBLE * grid_x AS lon, 12.805::DOUBLE + 0.01::DOUBLE * grid_y AS lat
    FROM (SELECT *, unnest(range(40))::INT AS grid_y
          FROM (SELECT day, unnest(range(25))::INT AS grid_x FROM (SELECT DISTINCT day FROM sources)))
), closest AS (
    SELECT day, grid_x, grid_y, value, ${great_circle_km} AS km, 1 / pow(greatest(km, 0.01), 2) AS weight
    FROM grid AS a JOIN sources AS b USING (day)
    QUALIFY row_number() OVER (PARTITION BY day, grid_x, grid_y ORDER BY km, b.lon, b.lat) <= 8
)
SELECT day, grid_x, grid_y, sum(weight * value) / sum(weight) AS pm25, count(*)::INT AS n_sources, min(km) AS nearest_km
FROM closest GROUP BY ALL
