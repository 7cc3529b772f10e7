SELECT store_number, status_code, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM store_api_responses
WHERE NOT COALESCE(status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT', FALSE)
