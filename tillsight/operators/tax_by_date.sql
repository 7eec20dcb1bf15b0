-- Tax and orders per label.
SELECT strftime(o.local_date, '%Y-%m-%d') AS group_label, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS tax_amount, CAST(count(*) AS BIGINT) AS order_count
FROM o  GROUP BY 1
