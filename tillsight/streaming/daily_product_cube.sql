-- Product sales, refunds and discounts per local date, branch and known product over every current valid order.
, s AS (
    SELECT CAST(c.local_ts AS DATE) AS local_date, c.config_id, ld.*
    FROM (SELECT DISTINCT id, order_id, product_id, qty, price_unit, discount, price_subtotal, price_subtotal_incl FROM pos_order_line) ld
    JOIN cur_local c ON c.id = ld.order_id AND c.state IN ('paid', 'done', 'invoiced')
    WHERE product_id IN (SELECT id FROM product_product)
)
SELECT local_date, config_id, product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(sum(qty) AS DOUBLE) AS quantity_sold,
       CAST(coalesce(sum(price_subtotal_incl) FILTER (qty >= 0), 0) AS DOUBLE) AS gross_sales,
       CAST(sum(price_subtotal_incl) AS DOUBLE) AS net_sales, CAST(sum(price_subtotal) AS DOUBLE) AS net_excl,
       CAST(coalesce(sum(-qty) FILTER (qty < 0), 0) AS DOUBLE) AS refund_quantity,
       CAST(coalesce(sum(-price_subtotal_incl) FILTER (price_subtotal_incl < 0), 0) AS DOUBLE) AS refund_amount,
       CAST(coalesce(sum(abs(qty) * price_unit * discount * 0.01), 0) AS DOUBLE) AS discount_amount
FROM s GROUP BY 1, 2, 3
