WITH stored_rows AS (
    SELECT *, {'value': value, 'unit': unit, 'lon': lon, 'lat': lat} AS content FROM ${compact_history}
), polled AS (
    SELECT *, {'value': value, 'unit': unit, 'lon': lon, 'lat': lat} AS content FROM ${ingest_measurements}
    QUALIFY id = max(id) OVER (PARTITION BY station_name, pollutant, measured_at)
)
SELECT station_name, pollutant, measured_at, unnest(coalesce(polled.content, stored_rows.content)),
       CASE WHEN stored_rows.id IS NULL THEN 'inserted'
            WHEN polled.id IS NULL THEN 'kept'
            WHEN polled.content IS DISTINCT FROM stored_rows.content THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored_rows FULL JOIN polled USING (station_name, pollutant, measured_at)
WHERE station_name IS NOT NULL AND pollutant IS NOT NULL AND measured_at IS NOT NULL
