-- Payment totals per local date, branch, cashier and method over every current valid order.
SELECT CAST(c.local_ts AS DATE) AS local_date, c.config_id, c.user_id, pd.payment_method_id,
       CAST(sum(pd.amount) AS DOUBLE) AS amount, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(DISTINCT pd.pos_order_id) AS BIGINT) AS order_count
FROM (SELECT DISTINCT id, pos_order_id, payment_method_id, amount FROM pos_payment) pd
JOIN cur_local c ON c.id = pd.pos_order_id AND c.state IN ('paid', 'done', 'invoiced')
GROUP BY 1, 2, 3, 4
