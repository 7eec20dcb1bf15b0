, g AS (
    SELECT l.employee_id AS waiter_id, coalesce(any_value(he.name), 'No Waiter') AS waiter_name,
           CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS total_sales, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity_sold, CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS refunds, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discounts
    FROM l LEFT JOIN hr_employee he ON he.id = l.employee_id GROUP BY l.employee_id
)

SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, waiter_id ASC NULLS FIRST) AS INTEGER) AS rank,
       waiter_id, waiter_name, total_sales, orders, quantity_sold, refunds, discounts,
       CASE WHEN (orders) IS NULL OR (orders) = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / CAST(orders AS DOUBLE) END AS average_order_value
FROM g ORDER BY rank LIMIT 500
