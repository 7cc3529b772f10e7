SELECT unnamed_0, product_code, weight,
       round_even(CASE WHEN contains(weight, 'g') OR contains(weight, 'ml') THEN amount / 1000 ELSE amount END, 5) AS weight_kg
FROM (
    SELECT *,
           CASE WHEN contains(weight, 'x')
                THEN TRY_CAST(NULLIF(regexp_extract(split_part(weight, 'x', 1), '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
                   * TRY_CAST(NULLIF(regexp_extract(split_part(weight, 'x', 2), '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
                ELSE TRY_CAST(NULLIF(regexp_extract(weight, '[0-9]+(?:\.[0-9]+)?'), '') AS DOUBLE)
           END AS amount
    FROM products
)
