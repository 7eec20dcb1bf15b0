-- The latest 5000 orders with labels and payment method names.
, top AS (SELECT * FROM o ORDER BY date_order DESC, id DESC LIMIT 5000),
names AS (
    SELECT pos_order_id, string_agg(payment_method_name, ', ' ORDER BY payment_method_name) AS payment_methods
    FROM p WHERE pos_order_id IN (SELECT id FROM top) GROUP BY pos_order_id
)
SELECT top.id, top.name AS order_reference, top.date_order, bc.name AS branch_name, ss.name AS session_name,
       coalesce(cc.cashier_name, '') AS cashier_name, coalesce(he.name, '') AS waiter_name,
       coalesce(rp.name, '') AS customer_name, top.state AS order_state,
       CAST(top.amount_total AS DOUBLE) AS total_amount, CAST(top.amount_tax AS DOUBLE) AS tax,
       CAST(top.amount_paid AS DOUBLE) AS paid_amount, CAST(top.amount_return AS DOUBLE) AS return_amount,
       coalesce(names.payment_methods, '') AS payment_methods
FROM top
    LEFT JOIN pos_config bc ON bc.id = top.config_id
    LEFT JOIN pos_session ss ON ss.id = top.session_id
    LEFT JOIN cashier cc ON cc.user_id = top.user_id
    LEFT JOIN hr_employee he ON he.id = top.employee_id
    LEFT JOIN res_partner rp ON rp.id = top.partner_id
    LEFT JOIN names ON names.pos_order_id = top.id
