SELECT "index", country_code, phone_valid, CASE WHEN phone_valid THEN phone_number END AS phone_number
FROM (
    SELECT "index", country_code, phone_number,
           CASE
               WHEN phone_number IS NULL THEN NULL
               WHEN country_code = 'GB' THEN regexp_matches(phone_number,
                   replace(replace('\A(?:#{10,11}|(?:\+44_\(0\)_#{2,4}|\+44_#{2,5}|\(?#{2,5}\)?)(?:_#{3,4}){2})\z',
                                   '#', '\p{Nd}'), '_', '[\t\n\x0B\f\r\x{85}\p{Z}]?'))
               WHEN country_code = 'DE' THEN regexp_matches(phone_number, '\A[\p{Nd} \-–+/()]{6,}[ .\-–/]?\p{Nd}')
               WHEN country_code = 'US' THEN regexp_matches(phone_number, '\A\(?\p{Nd}{3}\)?-? *\p{Nd}{3}-? *-?\p{Nd}{4}')
               ELSE TRUE
           END AS phone_valid
    FROM (SELECT "index", CASE WHEN country = 'United Kingdom' THEN 'GB' ELSE country_code END AS country_code,
                 phone_number FROM legacy_users)
)
