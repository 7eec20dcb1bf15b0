-- Method names of each order's payments, sorted and joined.
SELECT pos_order_id AS order_id, string_agg(payment_method_name, ', ' ORDER BY payment_method_name) AS payment_methods
FROM p GROUP BY pos_order_id
