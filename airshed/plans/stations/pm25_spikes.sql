WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY station_name, day) AS day_median FROM ${station_pm25}
    QUALIFY count(*) OVER (PARTITION BY station_name, day) >= 8
), spread AS (
    SELECT *, median(abs(value - day_median)) OVER (PARTITION BY station_name, day) AS day_mad FROM centred
)
SELECT id, station_name, measured_at, value, day_median, day_mad, (value - day_median) / day_mad AS score
FROM spread WHERE day_mad > 0 AND value - day_median > 6 * day_mad
