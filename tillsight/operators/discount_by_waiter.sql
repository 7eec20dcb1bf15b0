-- Discounts per waiter, top 20.
, g AS (
    SELECT l.employee_id AS id, coalesce(any_value(x.name), 'No Waiter') AS name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount
    FROM l LEFT JOIN hr_employee x ON x.id = l.employee_id
    WHERE discount > 0
    GROUP BY l.employee_id
)
SELECT CAST(row_number() OVER (ORDER BY discount_amount DESC, id ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, discount_amount
FROM g ORDER BY rank LIMIT 20
