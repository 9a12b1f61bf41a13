SELECT * EXCLUDE (predictor) FROM ${pooled_lines} WHERE predictor = 'humidity'
