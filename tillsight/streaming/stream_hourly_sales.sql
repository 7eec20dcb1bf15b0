-- Orders, sales and tax per local date and hour over every current valid order (all dates).
SELECT CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(amount_total) AS DOUBLE) AS sales, CAST(sum(amount_tax) AS DOUBLE) AS tax
FROM cur_local WHERE state IN ('paid', 'done', 'invoiced')
GROUP BY 1, 2
