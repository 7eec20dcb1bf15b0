-- standalone
-- Product look-up with display and category labels.
SELECT pp.id AS product_id, pp.product_tmpl_id,
       coalesce(CASE WHEN json_valid(pp.name) THEN json_extract_string(pp.name, '$$.en_US') END, pp.default_code, 'Product') AS product_label,
       pp.categ_id AS category_id, coalesce(pc.complete_name, pc.name, 'No Category') AS category_label,
       pp.sale_ok, pp.active
FROM product_product pp LEFT JOIN product_category pc ON pc.id = pp.categ_id
