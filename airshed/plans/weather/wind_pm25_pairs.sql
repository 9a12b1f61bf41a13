SELECT station_name, measured_at, x AS wind_speed, y AS pm25 FROM ${pm25_pairs} WHERE predictor = 'wind_speed'
