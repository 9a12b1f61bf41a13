-- Every entry of every listing. The last one with a given id counts.
SELECT *, coalesce(lon BETWEEN 80.1 AND 80.35 AND lat BETWEEN 12.8 AND 13.2, false) AS in_box,
       location_id IS NOT NULL AND loc_pos = max(loc_pos) OVER (PARTITION BY poll_id, location_id) AS counts
FROM (
    SELECT poll_id, fetched_at, http_status, loc_pos,
           (entry->>'id')::BIGINT AS location_id, entry->>'name' AS station_name,
           (entry->>'$.coordinates.longitude')::DOUBLE AS lon, (entry->>'$.coordinates.latitude')::DOUBLE AS lat,
           json_extract(entry, '$.sensors[*]') AS sensors
    FROM (SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS loc_pos, unnest(entries) AS entry
          FROM ${parsed_listings})
)
