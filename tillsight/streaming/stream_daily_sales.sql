-- Orders, net and gross sales, refunds and tax per local date over every current valid order.
SELECT CAST(local_ts AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(amount_total) AS DOUBLE) AS net_sales,
       CAST(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END) AS DOUBLE) AS total_sales,
       CAST(sum(CASE WHEN amount_total < 0 THEN -amount_total ELSE 0 END) AS DOUBLE) AS refunds,
       CAST(sum(amount_tax) AS DOUBLE) AS tax
FROM cur_local WHERE state IN ('paid', 'done', 'invoiced')
GROUP BY 1
