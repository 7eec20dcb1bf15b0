-- Side-by-side branch figures.
, ob AS (SELECT o.*, pc.name AS branch_name FROM o JOIN pos_config pc ON pc.id = o.config_id),
base AS (
    SELECT config_id, any_value(branch_name) AS branch_name, CAST(coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS total_sales, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS net_sales,
           CAST(count(*) AS BIGINT) AS total_orders, CAST(hour(max(local_ts)) AS INTEGER) AS sample_hour
    FROM ob GROUP BY config_id
),
lp AS (
    SELECT config_id, product_id, any_value(product_label) AS label, sum(price_subtotal_incl) AS s, sum(qty) AS q FROM l
    WHERE config_id IN (SELECT id FROM pos_config) GROUP BY config_id, product_id
),
tp AS (SELECT config_id, arg_max(label, (s, q, -product_id)) AS top_product FROM lp GROUP BY config_id),
lc AS (
    SELECT config_id, category_id, any_value(category_label) AS label, sum(price_subtotal_incl) AS s, sum(qty) AS q FROM l
    WHERE config_id IN (SELECT id FROM pos_config) GROUP BY config_id, category_id
),
tc AS (
    SELECT config_id, arg_max(label, (s, q, CASE WHEN category_id IS NULL THEN 9223372036854775807 ELSE -category_id END)) AS top_category
    FROM lc GROUP BY config_id
),
hh AS (SELECT config_id, local_hour AS h, sum(amount_total) AS s, count(*) AS n FROM ob GROUP BY 1, 2),
ph AS (SELECT config_id, lpad(CAST(arg_max(h, (s, n, -h)) AS VARCHAR), 2, '0') || ':00' AS peak_hour FROM hh GROUP BY config_id),
dd AS (SELECT config_id, iso_dow AS d, sum(amount_total) AS s, count(*) AS n FROM ob GROUP BY 1, 2),
pd AS (
    SELECT config_id, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][arg_max(d, (s, n, -d))] AS peak_day
    FROM dd GROUP BY config_id
),
pm AS (
    SELECT config_id, payment_method_name, CAST(sum(amount) AS DOUBLE) AS amount, CAST(count(DISTINCT pos_order_id) AS BIGINT) AS order_count
    FROM p GROUP BY 1, 2
),
pl AS (
    SELECT config_id, list({'payment_method_name': payment_method_name, 'amount': amount, 'order_count': order_count}
                            ORDER BY amount DESC, payment_method_name) AS payments
    FROM pm GROUP BY config_id
)
SELECT base.config_id AS branch_id, branch_name, total_sales, net_sales, total_orders, sample_hour,
       CASE WHEN (total_orders) IS NULL OR (total_orders) = 0 THEN 0.0 ELSE CAST(total_sales AS DOUBLE) / CAST(total_orders AS DOUBLE) END AS average_order_value,
       top_product, top_category, peak_hour, peak_day, coalesce(payments, []) AS payments
FROM base
    LEFT JOIN tp USING (config_id) LEFT JOIN tc USING (config_id) LEFT JOIN ph USING (config_id)
    LEFT JOIN pd USING (config_id) LEFT JOIN pl USING (config_id)
