SELECT poll_id, loc_pos, fetched_at, location_id, station_name, lon, lat,
       coalesce(len(sensors), 0)::INT AS n_sensors, in_box
FROM ${listing_entries}
