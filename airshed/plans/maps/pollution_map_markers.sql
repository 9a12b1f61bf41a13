SELECT id, station_name, value, geom.y AS lat, geom.x AS lon,
       'Station: ' || coalesce(station_name, 'None') || chr(10) || 'PM2.5: '
           || CASE WHEN isnan(value) THEN 'nan' ELSE coalesce(value::VARCHAR, 'None') END || ' µg/m³' AS label
FROM measurements WHERE pollutant = 'pm25'
