SELECT location_id, count(*) AS n_fetched, count(DISTINCT (sensor_id, measured_at)) AS n_distinct,
       median(age) AS median_age_s, max(age) AS max_age_s, max(measured_at) AS newest_at
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(measured_at)) / 1e6 AS age FROM ${response_entries})
WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL
