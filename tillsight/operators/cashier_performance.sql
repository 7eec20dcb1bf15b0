, d AS (SELECT user_id, sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))) AS discounts FROM al GROUP BY user_id),
g AS (
    SELECT o.user_id AS cashier_id, coalesce(any_value(c.cashier_name), 'No Cashier') AS cashier_name,
           CAST(coalesce(sum(amount_paid), 0) AS DOUBLE) AS total_collected, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS total_sales,
           CAST(count(*) AS BIGINT) AS number_of_orders, CAST(coalesce(sum(CASE WHEN amount_total < 0 THEN -amount_total ELSE 0 END), 0) AS DOUBLE) AS refunds
    FROM o LEFT JOIN cashier c ON c.user_id = o.user_id GROUP BY o.user_id
),
gd AS (
    SELECT g.*, CAST(coalesce(d.discounts, 0) AS DOUBLE) AS discounts,
           CASE WHEN (number_of_orders) IS NULL OR (number_of_orders) = 0 THEN 0.0 ELSE CAST(total_collected AS DOUBLE) / CAST(number_of_orders AS DOUBLE) END AS average_ticket_size
    FROM g LEFT JOIN d ON d.user_id IS NOT DISTINCT FROM g.cashier_id
)

, pm AS (
    SELECT user_id, payment_method_name, CAST(sum(amount) AS DOUBLE) AS amount FROM p GROUP BY user_id, payment_method_name
),
lists AS (
    SELECT user_id, list({'payment_method_name': payment_method_name, 'amount': amount} ORDER BY amount DESC, payment_method_name ASC) AS payment_method_breakdown
    FROM pm GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, total_collected DESC, cashier_id ASC NULLS FIRST) AS INTEGER) AS rank,
       cashier_id, cashier_name, total_collected, total_sales, number_of_orders, refunds, discounts, average_ticket_size,
       coalesce(lists.payment_method_breakdown, []) AS payment_method_breakdown
FROM gd LEFT JOIN lists ON lists.user_id IS NOT DISTINCT FROM gd.cashier_id
ORDER BY rank LIMIT 50
