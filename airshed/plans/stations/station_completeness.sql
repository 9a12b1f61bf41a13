SELECT *, date_diff('hour', last_hour, max(last_hour) OVER ()) AS silent_hours
FROM (SELECT station_name, pollutant, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours_reported,
             count(*) / (count(*) + coalesce(sum(gap), 0)) AS completeness,
             count(*) FILTER (gap > 0) AS n_gaps, coalesce(max(gap), 0) AS longest_gap_hours
      FROM ${series_hours} GROUP BY ALL)
