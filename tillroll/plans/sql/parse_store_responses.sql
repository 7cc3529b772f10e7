SELECT store_number, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       CAST(json_extract(body, '$.index') AS BIGINT) AS "index",
       json_extract_string(body, '$.address') AS address,
       json_extract_string(body, '$.longitude') AS longitude,
       json_extract_string(body, '$.lat') AS lat,
       json_extract_string(body, '$.locality') AS locality,
       json_extract_string(body, '$.store_code') AS store_code,
       json_extract_string(body, '$.staff_numbers') AS staff_numbers,
       json_extract_string(body, '$.opening_date') AS opening_date,
       json_extract_string(body, '$.store_type') AS store_type,
       json_extract_string(body, '$.latitude') AS latitude,
       json_extract_string(body, '$.country_code') AS country_code,
       json_extract_string(body, '$.continent') AS continent
FROM store_api_responses
WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
