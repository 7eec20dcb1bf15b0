-- Discounts per branch, top 20.
, g AS (
    SELECT l.config_id AS id, coalesce(any_value(x.name), 'No Branch') AS name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount
    FROM l LEFT JOIN pos_config x ON x.id = l.config_id
    WHERE discount > 0
    GROUP BY l.config_id
)
SELECT CAST(row_number() OVER (ORDER BY discount_amount DESC, id ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, discount_amount
FROM g ORDER BY rank LIMIT 20
