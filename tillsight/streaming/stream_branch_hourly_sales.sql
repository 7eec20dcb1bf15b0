-- Orders, sales and tax per branch, local date and hour over every current valid order.
SELECT c.config_id AS branch_id, CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour,
       coalesce(any_value(b.name), 'No Branch') AS branch_name, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(amount_total) AS DOUBLE) AS sales, CAST(sum(amount_tax) AS DOUBLE) AS tax
FROM cur_local c LEFT JOIN pos_config b ON b.id = c.config_id WHERE c.state IN ('paid', 'done', 'invoiced')
GROUP BY 1, 2, 3
