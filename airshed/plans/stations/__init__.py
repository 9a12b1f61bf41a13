"""Per-station time series and sensor health checks."""
