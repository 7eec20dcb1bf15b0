-- Every cohort in every month until the last with a purchase.
, buys AS (SELECT partner_id, CAST(date_trunc('month', local_date) AS DATE) AS month, amount_total FROM o WHERE partner_id IS NOT NULL AND amount_total > 0),
cohort AS (SELECT partner_id, min(month) AS cohort_month FROM buys GROUP BY partner_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohort GROUP BY cohort_month),
grid AS (SELECT cohort_month, n, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM buys), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.n AS cohort_size, count(DISTINCT b.partner_id) AS active_customers,
       count(DISTINCT b.partner_id) / g.n * 100 AS retention_percentage, count(b.partner_id) AS order_count, CAST(coalesce(sum(b.amount_total), 0) AS DOUBLE) AS sales
FROM grid g LEFT JOIN (buys JOIN cohort USING (partner_id)) b ON b.cohort_month = g.cohort_month AND b.month = g.month
GROUP BY g.cohort_month, g.month, g.n
