-- Payments per cashier label and method name.
SELECT coalesce(x.cashier_name, 'No Cashier') AS group_label, payment_method_name, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count
FROM p LEFT JOIN cashier x ON x.user_id = p.user_id GROUP BY 1, 2
