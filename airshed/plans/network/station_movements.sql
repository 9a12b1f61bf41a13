WITH moments AS (
    SELECT station_name, measured_at, day, arg_max(lon, id) AS lon, arg_max(lat, id) AS lat,
           {'lon': min(lon), 'lat': min(lat)} AS a, {'lon': max(lon), 'lat': max(lat)} AS b
    FROM ${city_readings} WHERE station_name IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
), fixes AS (
    SELECT * EXCLUDE (a, b), ${great_circle_km} > 0.05 AS split, [floor(lon * 1000), floor(lat * 1000)] AS place
    FROM moments
), steps AS (
    SELECT b.station_name, b.day, b.split, [a.place, b.place] AS ends, ${great_circle_km} AS km
    FROM fixes AS b ASOF LEFT JOIN fixes AS a ON a.station_name = b.station_name AND b.measured_at > a.measured_at
), days AS (
    SELECT station_name, day, count(*) AS n_fixes, coalesce(sum(km), 0) AS total_km, count(*) FILTER (km > 0.05) AS n_moves,
           count(*) FILTER (split) > 1
           OR n_moves > 1 AND list_unique(flatten(list(ends) FILTER (km > 0.05))) <= greatest(2, n_moves / 2) AS shared
    FROM steps GROUP BY station_name, day
)
SELECT station_name, day, n_fixes, CASE WHEN NOT shared THEN total_km END AS distance_km, n_moves,
       CASE WHEN shared THEN 'shared_name' WHEN total_km = 0 THEN 'fixed' WHEN n_moves = 0 THEN 'wobbling'
            WHEN n_moves = 1 THEN 'moved' ELSE 'mobile' END AS movement
FROM days
