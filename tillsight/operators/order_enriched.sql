-- Every current order with local calendar fields and labels.
SELECT c.id AS order_id, c.name AS order_reference, c.state, c.date_order, c.local_ts,
       CAST(c.local_ts AS DATE) AS local_date, CAST(hour(c.local_ts) AS INTEGER) AS local_hour,
       CAST(isodow(c.local_ts) AS INTEGER) AS iso_weekday, strftime(c.local_ts, '%G-%V') AS iso_week,
       coalesce(bc.name, 'No Branch') AS branch_label, coalesce(ss.name, 'No Session') AS session_label,
       coalesce(cc.cashier_name, 'No Cashier') AS cashier_label, coalesce(he.name, 'No Waiter') AS waiter_label,
       coalesce(rp.name, '') AS customer_name,
       CAST(c.amount_total AS DOUBLE) AS amount_total, CAST(c.amount_tax AS DOUBLE) AS amount_tax
FROM cur_local c
    LEFT JOIN pos_config bc ON bc.id = c.config_id
    LEFT JOIN pos_session ss ON ss.id = c.session_id
    LEFT JOIN cashier cc ON cc.user_id = c.user_id
    LEFT JOIN hr_employee he ON he.id = c.employee_id
    LEFT JOIN res_partner rp ON rp.id = c.partner_id
