-- What lines of known products add up to per local date, hour, branch, session, cashier and waiter over every current valid order.
, s AS (
    SELECT c.local_ts, c.config_id, c.session_id, c.user_id, c.employee_id, c.amount_tax, ld.*
    FROM (SELECT DISTINCT id, order_id, product_id, qty, price_unit, discount, price_subtotal, price_subtotal_incl FROM pos_order_line) ld
    JOIN cur_local c ON c.id = ld.order_id AND c.state IN ('paid', 'done', 'invoiced')
    WHERE product_id IN (SELECT id FROM product_product)
)
SELECT CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour, config_id, session_id, user_id, employee_id,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity_sold,
       CAST(coalesce(sum(price_subtotal_incl) FILTER (qty >= 0), 0) AS DOUBLE) AS gross_sales,
       CAST(coalesce(sum(price_subtotal) FILTER (qty >= 0), 0) AS DOUBLE) AS gross_excl,
       CAST(coalesce(sum(qty) FILTER (qty >= 0), 0) AS DOUBLE) AS gross_quantity,
       CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS net_sales, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS order_tax,
       CAST(coalesce(sum(-price_subtotal_incl) FILTER (price_subtotal_incl < 0), 0) AS DOUBLE) AS refunds,
       CAST(coalesce(sum(abs(qty) * price_unit * discount * 0.01), 0) AS DOUBLE) AS discounts
FROM s GROUP BY 1, 2, 3, 4, 5, 6
