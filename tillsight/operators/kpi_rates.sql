-- Sales per hour, per (top 50) waiter and per (top 50) cashier.
, w AS (
    SELECT employee_id, CAST(sum(price_subtotal_incl) AS DOUBLE) AS s FROM l GROUP BY employee_id
    ORDER BY s DESC, employee_id ASC NULLS FIRST LIMIT 50
),
c AS (
    SELECT user_id, CAST(sum(amount_total) AS DOUBLE) AS s, CAST(sum(amount_paid) AS DOUBLE) AS c FROM o GROUP BY user_id
    ORDER BY s DESC, c DESC, user_id ASC NULLS FIRST LIMIT 50
)
SELECT (SELECT CAST(coalesce(sum(amount_total), 0) AS DOUBLE) FROM o) / 24.0 AS sales_per_hour,
       (SELECT coalesce(avg(s), 0.0) FROM w) AS sales_per_waiter,
       (SELECT coalesce(avg(c), 0.0) FROM c) AS sales_per_cashier
