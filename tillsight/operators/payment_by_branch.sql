-- Payments per branch label and method name.
SELECT coalesce(x.name, 'No Branch') AS group_label, payment_method_name, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count
FROM p LEFT JOIN pos_config x ON x.id = p.config_id GROUP BY 1, 2
