-- Mean order tax per line by category label.
SELECT category_label AS group_label, CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 THEN 0.0 ELSE CAST(sum(amount_tax) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS tax_amount,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM l GROUP BY 1
