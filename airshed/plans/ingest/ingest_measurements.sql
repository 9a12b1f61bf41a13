SELECT response_id, pos, poll_id,
       (SELECT greatest(max(id), 0) FROM measurements) + row_number() OVER (ORDER BY poll_id, response_id, pos) AS id,
       station_name, pollutant, value, unit, measured_at, lon, lat
FROM ${matched_readings}
WHERE poll_id NOT IN ${rejected_polls}
