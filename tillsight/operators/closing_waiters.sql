-- Line sales per closing key and waiter name.
SELECT l.local_date AS business_date, bc.name AS branch_name, ss.name AS session_name, coalesce(cc.cashier_name, 'No Cashier') AS cashier_name, coalesce(he.name, 'No Waiter') AS waiter_name, CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS sales
FROM l LEFT JOIN pos_config bc ON bc.id = l.config_id
    LEFT JOIN pos_session ss ON ss.id = l.session_id
    LEFT JOIN cashier cc ON cc.user_id = l.user_id
    LEFT JOIN hr_employee he ON he.id = l.employee_id
GROUP BY ALL
