-- Payments per date label and method name.
SELECT strftime(p.local_date, '%Y-%m-%d') AS group_label, payment_method_name, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount, CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count
FROM p  GROUP BY 1, 2
