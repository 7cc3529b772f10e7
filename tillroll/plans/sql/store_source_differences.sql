SELECT * FROM (
    SELECT COALESCE(s.store_code, a.store_code) AS store_code,
           s.store_code IS NOT NULL AS in_snapshot, a.store_code IS NOT NULL AS in_api,
           CASE WHEN s.store_code IS NOT NULL AND a.store_code IS NOT NULL THEN list_filter([
               CASE WHEN s.address IS DISTINCT FROM a.address THEN 'address' END,
               CASE WHEN s.continent IS DISTINCT FROM a.continent THEN 'continent' END,
               CASE WHEN s.country_code IS DISTINCT FROM a.country_code THEN 'country_code' END,
               CASE WHEN s.latitude IS DISTINCT FROM a.latitude THEN 'latitude' END,
               CASE WHEN s.locality IS DISTINCT FROM a.locality THEN 'locality' END,
               CASE WHEN s.longitude IS DISTINCT FROM a.longitude THEN 'longitude' END,
               CASE WHEN s.opening_date IS DISTINCT FROM a.opening_date THEN 'opening_date' END,
               CASE WHEN s.staff_numbers IS DISTINCT FROM a.staff_numbers THEN 'staff_numbers' END,
               CASE WHEN s.store_type IS DISTINCT FROM a.store_type THEN 'store_type' END
           ], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS differing_columns
    FROM stores_final s FULL OUTER JOIN api_stores_final a ON s.store_code = a.store_code
)
WHERE NOT (in_snapshot AND in_api) OR len(differing_columns) > 0
