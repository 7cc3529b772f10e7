SELECT "index", store_code,
       CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America' ELSE continent END AS continent
FROM store_details
