, pg AS (
    SELECT payment_method_id, any_value(payment_method_name) AS payment_method_name,
           coalesce(any_value(journal_id), 0) AS journal_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount,
           CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count, any_value(method_type) AS method_type
    FROM p WHERE ${summary_payment_filter} GROUP BY payment_method_id
),
tot AS (SELECT sum(amount) AS t FROM pg)

SELECT CAST(row_number() OVER (ORDER BY amount DESC, payment_method_id ASC) AS INTEGER) AS rank,
       payment_method_name AS group_label, payment_method_id, amount AS total_sales, amount AS net_sales, order_count,
       0.0 AS quantity_sold, true AS quantity_not_applicable, 0.0 AS tax,
       CASE WHEN amount < 0 THEN -amount ELSE 0.0 END AS refunds, 0.0 AS discounts,
       CASE WHEN (order_count) IS NULL OR (order_count) = 0 THEN 0.0 ELSE CAST(amount AS DOUBLE) / CAST(order_count AS DOUBLE) END AS average_order_value,
       CASE WHEN t IS NULL OR t = 0 THEN 0.0 ELSE amount / t * 100.0 END AS percentage
FROM pg, tot ORDER BY rank
