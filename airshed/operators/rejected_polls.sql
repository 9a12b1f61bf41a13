-- The polls with a malformed body.
SELECT poll_id FROM ${parsed_listings} WHERE state = 'malformed'
UNION
SELECT poll_id FROM ${parsed_responses} WHERE state = 'malformed'
