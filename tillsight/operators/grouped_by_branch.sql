-- Grouped sales report by branch.
, g AS (
    SELECT l.config_id AS group_id, coalesce(any_value(x.name), 'No Branch') AS group_label,
           CAST(coalesce(sum(CASE WHEN qty >= 0 THEN price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS total_sales,
           CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS net_sales,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity_sold,
           CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 THEN 0.0 ELSE CAST(sum(amount_tax) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS tax,
           CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS refunds,
           CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discounts
    FROM l LEFT JOIN pos_config x ON x.id = l.config_id
    GROUP BY l.config_id
)

SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, group_label ASC, group_id ASC NULLS FIRST) AS INTEGER) AS rank,
       group_label, group_id, total_sales, net_sales, order_count, quantity_sold, tax, refunds, discounts,
       CASE WHEN (order_count) IS NULL OR (order_count) = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / CAST(order_count AS DOUBLE) END AS average_order_value
FROM g ORDER BY rank LIMIT 500
