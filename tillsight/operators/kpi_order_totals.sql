-- Order-level headline KPIs (basis incl).
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS net_sales,
       CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS total_sales,
       CAST(coalesce(sum(CASE WHEN amount_total < 0 THEN -amount_total ELSE 0 END), 0) AS DOUBLE) AS total_refunds,
       CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS total_tax,
       CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 THEN 0.0 ELSE CAST(CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS average_order_value
FROM o
