-- standalone
-- Pick-lists of the filter form, ranked by name within kind.
WITH rows AS (
    SELECT 'branch' AS kind, id, name FROM pos_config
    UNION ALL SELECT 'cashier', u.id, coalesce(rp.name, u.login) FROM res_users u LEFT JOIN res_partner rp ON rp.id = u.partner_id
    UNION ALL SELECT 'waiter', id, name FROM hr_employee WHERE active
    UNION ALL SELECT 'category', id, coalesce(complete_name, name) FROM product_category
    UNION ALL SELECT 'product', id, coalesce(CASE WHEN json_valid(name) THEN json_extract_string(name, '$$.en_US') END, default_code, 'Product')
              FROM product_product WHERE active AND sale_ok
    UNION ALL SELECT 'method', id, name FROM pos_payment_method
),
r AS (
    SELECT kind, id, name, CAST(row_number() OVER (PARTITION BY kind ORDER BY name ASC NULLS LAST, id) AS INTEGER) AS rank
    FROM rows
)
SELECT * FROM r WHERE kind <> 'product' OR rank <= 2000
