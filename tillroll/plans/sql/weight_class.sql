SELECT unnamed_0, product_code, weight_kg,
       CASE WHEN weight_kg IS NULL THEN 'Unknown' WHEN weight_kg < 2 THEN 'Light'
            WHEN weight_kg < 40 THEN 'Mid_Sized' WHEN weight_kg < 140 THEN 'Heavy'
            ELSE 'Truck_Required' END AS weight_class
FROM (
    SELECT unnamed_0, product_code,
           round_even(CASE
               WHEN unit IN ('kg', '') THEN amount
               WHEN unit IN ('g', 'ml') THEN amount / 1000
               WHEN unit = 'oz' THEN amount * 0.028349523125
           END, 5) AS weight_kg
    FROM (
        SELECT *,
               lower(regexp_extract(CASE WHEN contains(weight, 'x') THEN split_part(weight, 'x', 2) ELSE weight END,
                                    '([0-9]+(?:\.[0-9]+)?)\s*([A-Za-z]*)', 2)) AS unit,
               CASE WHEN contains(weight, 'x')
                    THEN TRY_CAST(NULLIF(regexp_extract(split_part(weight, 'x', 1), '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
                       * TRY_CAST(NULLIF(regexp_extract(split_part(weight, 'x', 2), '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
                    ELSE TRY_CAST(NULLIF(regexp_extract(weight, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
               END AS amount
        FROM products
    )
)
