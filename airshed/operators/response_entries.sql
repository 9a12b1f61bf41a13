-- Every reading of every response.
SELECT response_id, pos, poll_id, location_id, fetched_at,
       (entry->>'sensorsId')::BIGINT AS sensor_id, (entry->>'value')::DOUBLE AS value,
       CASE WHEN (entry->>'$.datetime.utc') LIKE '____-__-__T__:__%'
            THEN try_cast(regexp_replace(entry->>'$.datetime.utc', '(Z|[+-][\d:]+)$', '') AS TIMESTAMP)
       END AS measured_at
FROM (SELECT *, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS entry FROM ${parsed_responses})
