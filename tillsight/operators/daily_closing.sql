-- Daily closing sheet per local date, branch, session and cashier.
, pay AS (
    SELECT pos_order_id AS order_id,
           sum(CASE WHEN method_type = 'cash' THEN amount ELSE 0 END) AS cash,
           sum(CASE WHEN method_type = 'bank' THEN amount ELSE 0 END) AS bank,
           sum(CASE WHEN method_type = 'mobile' THEN amount ELSE 0 END) AS mobile,
           sum(CASE WHEN method_type = 'other' THEN amount ELSE 0 END) AS other
    FROM p GROUP BY pos_order_id
),
disc AS (SELECT order_id, sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))) AS disc FROM l GROUP BY order_id),
k AS (
    SELECT o.local_date AS business_date, bc.name AS branch_name, ss.name AS session_name, coalesce(cc.cashier_name, 'No Cashier') AS cashier_name, ss.start_at, ss.stop_at, ss.cash_register_balance_start, ss.cash_register_balance_end_real,
           o.amount_total, o.amount_tax, pay.cash, pay.bank, pay.mobile, pay.other, disc.disc
    FROM o LEFT JOIN pay ON pay.order_id = o.id LEFT JOIN disc ON disc.order_id = o.id
    LEFT JOIN pos_config bc ON bc.id = o.config_id
    LEFT JOIN pos_session ss ON ss.id = o.session_id
    LEFT JOIN cashier cc ON cc.user_id = o.user_id
)
SELECT business_date, branch_name, session_name,
       max(start_at) AS opening_time, max(stop_at) AS closing_time,
       CAST(max(cash_register_balance_start) AS DOUBLE) AS opening_balance,
       CAST(coalesce(max(cash_register_balance_end_real), 0) AS DOUBLE) AS closing_balance,
       cashier_name,
       CAST(coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS total_sales, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS net_sales, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(CASE WHEN amount_total < 0 THEN -amount_total ELSE 0 END), 0) AS DOUBLE) AS refunds, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS tax,
       CAST(coalesce(sum(cash), 0) AS DOUBLE) AS cash_sales, CAST(coalesce(sum(bank), 0) AS DOUBLE) AS bank_card_sales, CAST(coalesce(sum(mobile), 0) AS DOUBLE) AS mobile_money_sales,
       CAST(coalesce(sum(other), 0) AS DOUBLE) AS other_payment_methods,
       CAST(coalesce(sum(coalesce(cash, 0) + coalesce(bank, 0) + coalesce(mobile, 0) + coalesce(other, 0)), 0) AS DOUBLE) AS total_collected,
       CAST(coalesce(sum(disc), 0) AS DOUBLE) AS discounts,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 THEN 0.0 ELSE CAST(CAST(coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS average_order_value
FROM k GROUP BY business_date, branch_name, session_name, cashier_name
