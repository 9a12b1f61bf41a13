SELECT location_id, sensor_id,
       last(pollutant ORDER BY fetched_at, poll_id) AS pollutant, last(unit ORDER BY fetched_at, poll_id) AS unit,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_polls
FROM ${listed_sensors} GROUP BY ALL
