-- Sales per local day.
SELECT strftime(local_date, '%Y-%m-%d') AS label,
       CAST(coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS total_sales, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS basis_amount, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS net_sales,
       CAST(count(*) AS BIGINT) AS order_count, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS tax_amount
FROM o GROUP BY 1 ORDER BY 1
