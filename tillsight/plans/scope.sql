-- The filtered fact sets of a report, in plain SQL over the raw tables:
-- cur = latest version per order, o = current orders in the filter,
-- l = their lines (one per id, known product, labelled, passing the line's own product and
-- category test), al = lines with any product,
-- p = their payments (one per id, known method, typed).
WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM pos_order
    ) WHERE rn = 1
),
cur_local AS (
    SELECT *, timezone('${tz}', timezone('UTC', date_order)) AS local_ts
    FROM cur
),
o AS (
    SELECT *, CAST(local_ts AS DATE) AS local_date, CAST(hour(local_ts) AS INTEGER) AS local_hour,
           CAST(isodow(local_ts) AS INTEGER) AS iso_dow
    FROM cur_local
    WHERE state IN (${states})
      AND CAST(local_ts AS DATE) BETWEEN DATE '${d0}' AND DATE '${d1}'
      AND ${order_filter}
),
prod AS (
    SELECT pp.id AS product_id,
           coalesce(CASE WHEN json_valid(pp.name) THEN json_extract_string(pp.name, '$$.en_US') END, pp.default_code, 'Product') AS product_label,
           coalesce(CASE WHEN json_valid(pp.name) THEN json_extract_string(pp.name, '$$.en_US') END, 'Product') AS product_name_only,
           pp.categ_id AS category_id,
           coalesce(pc.complete_name, pc.name, 'No Category') AS category_label
    FROM product_product pp LEFT JOIN product_category pc ON pc.id = pp.categ_id
),
cashier AS (
    SELECT u.id AS user_id, coalesce(rp.name, u.login) AS cashier_name
    FROM res_users u LEFT JOIN res_partner rp ON rp.id = u.partner_id
),
meth AS (
    SELECT id AS payment_method_id, name AS payment_method_name, journal_id, journal_type,
           CASE
               WHEN coalesce(journal_type, '') = 'cash' OR lower(coalesce(name, '')) LIKE '%cash%' THEN 'cash'
               WHEN regexp_matches(lower(coalesce(name, '')), 'mobile|momo|telebirr|mpesa|wallet') THEN 'mobile'
               WHEN coalesce(journal_type, '') = 'bank' OR regexp_matches(lower(coalesce(name, '')), 'card|bank|visa|master') THEN 'bank'
               ELSE 'other'
           END AS method_type
    FROM pos_payment_method
),
al AS (
    SELECT ld.*, o.config_id, o.session_id, o.user_id, o.employee_id, o.local_ts, o.local_date, o.local_hour,
           o.iso_dow, o.amount_total, o.amount_tax
    FROM (SELECT DISTINCT id, order_id, product_id, qty, price_unit, discount, price_subtotal, price_subtotal_incl
          FROM pos_order_line) ld
    JOIN o ON o.id = ld.order_id
),
l AS (
    SELECT al.*, prod.product_label, prod.product_name_only, prod.category_id, prod.category_label
    FROM al JOIN prod ON prod.product_id = al.product_id
    WHERE ${line_filter}
),
p AS (
    SELECT pd.*, o.config_id, o.session_id, o.user_id, o.employee_id, o.local_date, meth.payment_method_name,
           meth.journal_id, meth.journal_type, meth.method_type
    FROM (SELECT DISTINCT id, pos_order_id, payment_method_id, amount FROM pos_payment) pd
    JOIN o ON o.id = pd.pos_order_id
    JOIN meth ON meth.payment_method_id = pd.payment_method_id
)
