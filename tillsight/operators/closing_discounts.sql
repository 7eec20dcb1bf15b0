-- Discounts per closing key having lines.
SELECT l.local_date AS business_date, bc.name AS branch_name, ss.name AS session_name, coalesce(cc.cashier_name, 'No Cashier') AS cashier_name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discounts
FROM l LEFT JOIN pos_config bc ON bc.id = l.config_id
    LEFT JOIN pos_session ss ON ss.id = l.session_id
    LEFT JOIN cashier cc ON cc.user_id = l.user_id
GROUP BY ALL
