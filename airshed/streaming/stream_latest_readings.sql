SELECT station_name, pollutant, id, measured_at, value, unit, geom.x AS lon, geom.y AS lat FROM ${series_readings}
QUALIFY row_number() OVER (PARTITION BY station_name, pollutant ORDER BY measured_at DESC, id DESC) = 1
