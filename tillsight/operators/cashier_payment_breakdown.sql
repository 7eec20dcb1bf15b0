-- Payments per cashier (0 for none) and method name.
SELECT coalesce(user_id, 0) AS cashier_id, payment_method_name, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount FROM p GROUP BY 1, 2
