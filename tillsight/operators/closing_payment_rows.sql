-- Payments per branch, session and method name.
SELECT coalesce(bc.name, 'No Branch') AS branch_name, coalesce(ss.name, 'No Session') AS session_name,
       p.payment_method_name, CAST(coalesce(sum(p.amount), 0) AS DOUBLE) AS amount, CAST(count(DISTINCT p.pos_order_id) AS BIGINT) AS order_count
FROM p LEFT JOIN pos_config bc ON bc.id = p.config_id LEFT JOIN pos_session ss ON ss.id = p.session_id
GROUP BY ALL
