-- Best-selling categories, top 20.
, g AS (
    SELECT category_id, any_value(category_label) AS category_name,
           CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity_sold,
           CAST(coalesce(sum(CASE WHEN qty >= 0 THEN price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS gross_sales,
           CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS net_sales, CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS basis_amount,
           CAST(coalesce(sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END), 0) AS DOUBLE) AS refund_quantity, CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS refund_amount, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount,
           CAST(count(DISTINCT product_id) AS BIGINT) AS product_count
    FROM l GROUP BY category_id
)
SELECT CAST(row_number() OVER (ORDER BY basis_amount DESC, quantity_sold DESC, category_id ASC NULLS FIRST) AS INTEGER) AS rank,
       category_id, category_name, quantity_sold, gross_sales, net_sales, basis_amount, refund_quantity, refund_amount,
       discount_amount, product_count
FROM g ORDER BY rank LIMIT 20
