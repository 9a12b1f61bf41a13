SELECT id, ward_id, zone_name, station_name, pollutant, value, measured_at FROM ${ward_matches}
