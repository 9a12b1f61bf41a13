SELECT id, station_name, pollutant, measured_at, value, unit, geom.x AS lon, geom.y AS lat, n_copies, first_id, revised
FROM measurements
JOIN (SELECT max(id) AS last_id, count(*) AS n_copies, min(id) AS first_id, count(DISTINCT [value]) > 1 AS revised
      FROM measurements
      GROUP BY station_name, pollutant, measured_at,
               CASE WHEN station_name IS NULL OR pollutant IS NULL OR measured_at IS NULL THEN id END) ON id = last_id
