-- Tax and orders per label.
SELECT coalesce(x.name, 'No Branch') AS group_label, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS tax_amount, CAST(count(*) AS BIGINT) AS order_count
FROM o LEFT JOIN pos_config x ON x.id = o.config_id GROUP BY 1
