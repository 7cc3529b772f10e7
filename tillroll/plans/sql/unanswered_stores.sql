SELECT store_number, arg_max(status_code, fetched_at) AS last_status,
       max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM store_api_responses
GROUP BY store_number
HAVING NOT bool_or(COALESCE(status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                            AND list_contains(json_keys(body), 'store_code'), FALSE))
