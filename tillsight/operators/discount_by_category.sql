-- Discounts per category, top 20.
, g AS (
    SELECT l.category_id AS id, coalesce(any_value(coalesce(x.complete_name, x.name)), 'No Category') AS name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount
    FROM l LEFT JOIN product_category x ON x.id = l.category_id
    WHERE discount > 0
    GROUP BY l.category_id
)
SELECT CAST(row_number() OVER (ORDER BY discount_amount DESC, id ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, discount_amount
FROM g ORDER BY rank LIMIT 20
