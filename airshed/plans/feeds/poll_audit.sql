WITH listings AS ${parsed_listings}, responses AS ${parsed_responses}, locations AS ${listing_entries}, polls AS (
    SELECT poll_id, coalesce(state, 'missing') AS listing_state, coalesce(listed, []) AS listed,
           coalesce(states, []) AS states, coalesce(asked, []) AS asked, coalesce(answered, []) AS answered
    FROM listings
    FULL JOIN (SELECT poll_id, list(state) AS states, list(DISTINCT location_id) AS asked,
                      list(location_id) FILTER (state = 'ok') AS answered
               FROM responses GROUP BY ALL) USING (poll_id)
    LEFT JOIN (SELECT poll_id, list(location_id) AS listed FROM locations WHERE counts GROUP BY ALL) USING (poll_id)
)
SELECT poll_id, listing_state, len(listed) AS n_listed, len(states) AS n_responses,
       len([s FOR s IN states IF s = 'error']) AS n_errors,
       len([s FOR s IN states IF s = 'malformed']) AS n_malformed,
       len([id FOR id IN listed IF NOT list_contains(answered, id)]) AS n_unanswered,
       len([id FOR id IN asked IF NOT list_contains(listed, id)]) AS n_unlisted,
       listing_state = 'malformed' OR n_malformed > 0 AS rejected
FROM polls
