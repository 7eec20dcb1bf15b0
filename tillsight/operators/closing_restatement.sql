-- standalone
-- Every date and branch from the versions saved by its end, and from the last ones.
WITH v AS (
    SELECT DISTINCT id, state, config_id, amount_total, write_date, timezone('${tz}', timezone('UTC', write_date)) AS saved,
           CAST(timezone('${tz}', timezone('UTC', date_order)) AS DATE) AS d
    FROM pos_order
),
days AS (SELECT DISTINCT id, d AS business_date FROM v),
reported AS (
    SELECT days.id, business_date, arg_max(v, write_date) AS v FROM days JOIN v ON v.id = days.id AND v.saved < business_date + INTERVAL 1 DAY GROUP BY ALL
),
current AS (SELECT days.id, business_date, arg_max(v, write_date) AS v FROM days JOIN v ON v.id = days.id GROUP BY ALL),
counted AS (
    SELECT id, business_date, v.config_id AS config_id, v.amount_total AS amount, 1 AS r, 0 AS c FROM reported WHERE v.d = business_date AND v.state IN ('paid', 'done', 'invoiced')
    UNION ALL
    SELECT id, business_date, v.config_id, v.amount_total, 0, 1 FROM current WHERE v.d = business_date AND v.state IN ('paid', 'done', 'invoiced')
),
per_order AS (SELECT id, business_date, config_id, sum(r) AS r, sum(c) AS c, sum(r * amount) AS rs, sum(c * amount) AS cs FROM counted GROUP BY ALL)
SELECT business_date, config_id, CAST(sum(r) AS BIGINT) AS reported_orders, CAST(sum(rs) AS DOUBLE) AS reported_sales, CAST(sum(c) AS BIGINT) AS current_orders,
       CAST(sum(cs) AS DOUBLE) AS current_sales, CAST(sum(cs) - sum(rs) AS DOUBLE) AS sales_change,
       count(*) FILTER (c > r) AS added_orders, count(*) FILTER (c < r) AS removed_orders
FROM per_order GROUP BY ALL
