, sold AS (SELECT config_id, CAST(date_trunc('month', local_date) AS DATE) AS month, count(*) AS n, sum(amount_total) AS s FROM o GROUP BY ALL),
ends AS (SELECT config_id, min(month) AS first, max(month) AS last FROM sold GROUP BY config_id),
months AS (SELECT config_id, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM ends),
f AS (SELECT m.config_id, m.month, coalesce(n, 0) AS n, coalesce(s, 0) AS s FROM months m LEFT JOIN sold ON sold.config_id IS NOT DISTINCT FROM m.config_id AND sold.month = m.month),
w AS (SELECT *, lag(s, 1) OVER (PARTITION BY config_id ORDER BY month) AS p, lag(s, 12) OVER (PARTITION BY config_id ORDER BY month) AS y FROM f)
SELECT config_id, month, n AS order_count, CAST(s AS DOUBLE) AS net_sales, CAST(p AS DOUBLE) AS previous_month_sales, CAST(y AS DOUBLE) AS last_year_sales,
       CASE WHEN p > 0 THEN CAST(s - p AS DOUBLE) / CAST(p AS DOUBLE) * 100 END AS month_growth_percentage,
       CASE WHEN y > 0 THEN CAST(s - y AS DOUBLE) / CAST(y AS DOUBLE) * 100 END AS year_growth_percentage
FROM w
