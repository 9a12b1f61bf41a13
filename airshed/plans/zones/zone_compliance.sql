SELECT *, (rank() OVER (PARTITION BY month ORDER BY share_over DESC))::INT AS zone_rank
FROM (SELECT zone_name, date_trunc('month', day)::DATE AS month, count(*) AS days_observed,
             count(*) FILTER (avg_pm25 > 60) AS days_over, count(*) FILTER (avg_pm25 > 60) / count(*) AS share_over,
             first(day ORDER BY avg_pm25 DESC, day) AS worst_day, max(avg_pm25) AS worst_mean
      FROM ${daily_zone_risk} GROUP BY ALL)
