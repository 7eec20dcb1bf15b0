-- Every active target against the current valid orders of its dates, company, branch, cashier and waiter.
, a AS (
    SELECT t.id, any_value(t.currency_id) AS currency_id, CAST(any_value(t.target_amount) AS DOUBLE) AS amount,
           any_value(t.target_orders) AS goal, CAST(any_value(t.target_avg_order_value) AS DOUBLE) AS mean_goal,
           CAST(coalesce(sum(c.amount_total), 0) AS DOUBLE) AS sales, count(c.id) AS orders
    FROM pos_sales_target t LEFT JOIN cur_local c
      ON c.state IN ('paid', 'done', 'invoiced') AND CAST(c.local_ts AS DATE) BETWEEN t.date_start AND t.date_end
     AND c.company_id = t.company_id AND (t.pos_config_id IS NULL OR t.pos_config_id = c.config_id)
     AND (t.cashier_id IS NULL OR t.cashier_id = c.user_id) AND (t.waiter_id IS NULL OR t.waiter_id = c.employee_id)
    WHERE t.active GROUP BY t.id
)
SELECT id AS target_id, currency_id, amount AS target_amount, sales AS actual_sales, CAST(orders AS BIGINT) AS actual_orders,
       coalesce(sales / nullif(orders, 0), 0.0) AS actual_avg_order_value,
       coalesce(sales / nullif(amount, 0) * 100, 0.0) AS achievement_percentage, greatest(amount - sales, 0.0) AS remaining_target,
       coalesce(orders / nullif(goal, 0) * 100, 0.0) AS orders_target_achievement,
       coalesce(sales / nullif(orders, 0) / nullif(mean_goal, 0) * 100, 0.0) AS avg_order_value_target_achievement
FROM a
