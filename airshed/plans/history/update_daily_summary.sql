WITH history AS ${refreshed_history}
SELECT zone_name, measured_at::DATE AS day, pollutant, count(*) AS n_readings, count(*) FILTER (is_new) AS n_added,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM (WITH measurements AS (FROM history) FROM ${ward_matches})
WHERE isfinite(value) AND pollutant IS NOT NULL AND measured_at IS NOT NULL AND zone_name IS NOT NULL
GROUP BY ALL
