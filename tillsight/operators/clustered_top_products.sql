-- Best-selling products, top 20 by basis amount (basis incl), then quantity, then id.
, g AS (
    SELECT product_id, any_value(product_label) AS product_name, any_value(category_label) AS category_name,
           CAST(sum(qty) AS DOUBLE) AS quantity_sold,
           CAST(coalesce(sum(CASE WHEN qty >= 0 THEN price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS gross_sales,
           CAST(sum(price_subtotal_incl) AS DOUBLE) AS net_sales,
           CAST(sum(price_subtotal_incl) AS DOUBLE) AS basis_amount,
           CAST(sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END) AS DOUBLE) AS refund_quantity,
           CAST(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END) AS DOUBLE) AS refund_amount,
           CAST(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))) AS DOUBLE) AS discount_amount,
           CASE WHEN sum(abs(qty)) = 0 THEN 0.0
                ELSE CAST(sum(price_subtotal_incl) AS DOUBLE) / CAST(sum(abs(qty)) AS DOUBLE) END AS average_unit_price
    FROM l GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY basis_amount DESC, quantity_sold DESC, product_id ASC NULLS FIRST) AS INTEGER) AS rank,
       product_id, product_name, category_name, quantity_sold, gross_sales, net_sales, basis_amount,
       refund_quantity, refund_amount, discount_amount, average_unit_price
FROM g
ORDER BY rank
LIMIT 20
