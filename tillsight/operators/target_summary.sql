-- Target progress for the period (as of ${today}).
, t AS (
    SELECT * FROM pos_sales_target
    WHERE active AND date_start <= DATE '${d1}' AND date_end >= DATE '${d0}'
),
ta AS (
    SELECT CAST(count(*) AS BIGINT) AS target_count, CAST(coalesce(sum(target_amount), 0) AS DOUBLE) AS monthly_target,
           CAST(coalesce(sum(target_orders), 0) AS BIGINT) AS target_orders,
           CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 THEN 0.0 ELSE CAST(sum(target_avg_order_value) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS target_avg_order_value
    FROM t
),
a AS (SELECT CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS actual_sales, CAST(count(*) AS BIGINT) AS actual_orders FROM o),
r AS (
    SELECT *, CASE WHEN (actual_orders) IS NULL OR (actual_orders) = 0 THEN 0.0 ELSE CAST(actual_sales AS DOUBLE) / CAST(actual_orders AS DOUBLE) END AS actual_avg_order_value,
           greatest(monthly_target - actual_sales, 0.0) AS remaining_target,
           greatest(date_diff('day', DATE '${today}', DATE '${d1}') + 1, 1) AS days_left
    FROM ta, a
)
SELECT target_count, monthly_target, actual_sales,
       CASE WHEN (monthly_target) IS NULL OR (monthly_target) = 0 THEN 0.0 ELSE CAST(actual_sales AS DOUBLE) / CAST(monthly_target AS DOUBLE) END * 100.0 AS achievement_percentage,
       remaining_target,
       CASE WHEN (days_left) IS NULL OR (days_left) = 0 THEN 0.0 ELSE CAST(remaining_target AS DOUBLE) / CAST(days_left AS DOUBLE) END AS required_average_daily_sales,
       target_orders, actual_orders,
       CASE WHEN (target_orders) IS NULL OR (target_orders) = 0 THEN 0.0 ELSE CAST(actual_orders AS DOUBLE) / CAST(target_orders AS DOUBLE) END * 100.0 AS orders_target_achievement,
       target_avg_order_value, actual_avg_order_value,
       CASE WHEN (target_avg_order_value) IS NULL OR (target_avg_order_value) = 0 THEN 0.0 ELSE CAST(actual_avg_order_value AS DOUBLE) / CAST(target_avg_order_value AS DOUBLE) END * 100.0 AS avg_order_value_target_achievement
FROM r
