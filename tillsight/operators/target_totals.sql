-- standalone
-- Active targets per branch plus a total row.
SELECT false AS is_total, pos_config_id AS group_id, CAST(count(*) AS BIGINT) AS target_count,
       CAST(coalesce(sum(target_amount), 0) AS DOUBLE) AS target_amount, CAST(coalesce(sum(target_orders), 0) AS BIGINT) AS target_orders
FROM pos_sales_target WHERE active GROUP BY pos_config_id
UNION ALL
SELECT true, NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(target_amount), 0) AS DOUBLE), CAST(coalesce(sum(target_orders), 0) AS BIGINT)
FROM pos_sales_target WHERE active
