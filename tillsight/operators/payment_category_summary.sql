, pg AS (
    SELECT payment_method_id, any_value(payment_method_name) AS payment_method_name,
           coalesce(any_value(journal_id), 0) AS journal_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount,
           CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count, any_value(method_type) AS method_type
    FROM p WHERE ${summary_payment_filter} GROUP BY payment_method_id
),
tot AS (SELECT sum(amount) AS t FROM pg)

, ty AS (SELECT method_type, sum(amount) AS amount, CAST(sum(order_count) AS BIGINT) AS order_count FROM pg GROUP BY method_type),
tt AS (SELECT sum(amount) AS t FROM ty)
SELECT method_type, amount, order_count,
       CASE WHEN t IS NULL OR t = 0 THEN 0.0 ELSE amount / t * 100.0 END AS percentage
FROM ty, tt
