-- Sales under every metric basis per local date, hour, branch, cashier and waiter over every current valid order.
, q AS (
    SELECT order_id, sum(qty) AS quantity FROM (SELECT DISTINCT id, order_id, qty FROM pos_order_line) GROUP BY 1
),
v AS (
    SELECT c.*, amount_total - amount_tax AS excl, coalesce(quantity, 0) AS quantity
    FROM cur_local c LEFT JOIN q ON q.order_id = c.id WHERE state IN ('paid', 'done', 'invoiced')
)
SELECT CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour, config_id, user_id, employee_id,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(amount_total) AS DOUBLE) AS net_sales, CAST(sum(excl) AS DOUBLE) AS net_excl, CAST(sum(quantity) AS DOUBLE) AS net_quantity,
       CAST(coalesce(sum(amount_total) FILTER (amount_total >= 0), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(excl) FILTER (amount_total >= 0), 0) AS DOUBLE) AS total_excl,
       CAST(coalesce(sum(quantity) FILTER (amount_total >= 0), 0) AS DOUBLE) AS total_quantity,
       CAST(coalesce(sum(-amount_total) FILTER (amount_total < 0), 0) AS DOUBLE) AS refunds,
       CAST(sum(amount_tax) AS DOUBLE) AS tax, CAST(sum(amount_paid) AS DOUBLE) AS collected
FROM v GROUP BY 1, 2, 3, 4, 5
