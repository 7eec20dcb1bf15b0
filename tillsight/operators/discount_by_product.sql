-- Discounts per product, top 20.
, g AS (
    SELECT l.product_id AS id, coalesce(any_value(l.product_name_only), 'Product') AS name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount
    FROM l 
    WHERE discount > 0
    GROUP BY l.product_id
)
SELECT CAST(row_number() OVER (ORDER BY discount_amount DESC, id ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, discount_amount
FROM g ORDER BY rank LIMIT 20
