SELECT "index", store_code, staff_numbers,
       TRY_CAST(NULLIF(regexp_extract(staff_numbers, '[0-9]+'), '') AS BIGINT) AS staff
FROM store_details
