, line_sum AS (SELECT order_id, sum(price_subtotal_incl) AS s FROM (SELECT DISTINCT id, order_id, price_subtotal_incl FROM pos_order_line) GROUP BY order_id),
pay_sum AS (SELECT pos_order_id, sum(amount) AS s FROM (SELECT DISTINCT id, pos_order_id, amount FROM pos_payment) GROUP BY pos_order_id)
SELECT o.id AS order_id, o.name AS order_reference, CAST(amount_total AS DOUBLE) AS amount_total,
       CAST(coalesce(l.s, 0) AS DOUBLE) AS line_total, CAST(coalesce(p.s, 0) AS DOUBLE) AS payment_total,
       CAST(coalesce(l.s, 0) - amount_total AS DOUBLE) AS line_difference, CAST(coalesce(p.s, 0) - amount_total AS DOUBLE) AS payment_difference
FROM o LEFT JOIN line_sum l ON l.order_id = o.id LEFT JOIN pay_sum p ON p.pos_order_id = o.id
WHERE coalesce(l.s, 0) <> amount_total OR coalesce(p.s, 0) <> amount_total
