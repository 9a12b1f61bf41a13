SELECT poll_id, loc_pos,
       (SELECT greatest(max(id), 0) FROM stations) + row_number() OVER (ORDER BY poll_id, loc_pos) AS id,
       station_name, lat, lon
FROM (SELECT * FROM ${listing_entries} WHERE http_status = 200 AND in_box
      QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY location_id NULLS LAST, loc_pos) <= 5)
