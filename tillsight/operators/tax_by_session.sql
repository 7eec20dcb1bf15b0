-- Tax and orders per label.
SELECT coalesce(x.name, 'No Session') AS group_label, CAST(coalesce(sum(amount_tax), 0) AS DOUBLE) AS tax_amount, CAST(count(*) AS BIGINT) AS order_count
FROM o LEFT JOIN pos_session x ON x.id = o.session_id GROUP BY 1
