-- Headline figure under each basis.
, v AS (
    SELECT (SELECT CAST(coalesce(sum(amount_total), 0) AS DOUBLE) FROM o) AS incl,
           (SELECT CAST(coalesce(sum(amount_total - amount_tax), 0) AS DOUBLE) FROM o) AS excl,
           (SELECT CAST(coalesce(sum(qty), 0) AS DOUBLE) FROM l) AS qty
)
SELECT 'incl' AS basis, 'Sales Including Tax' AS basis_label, 'sales_including_tax' AS metric_name, incl AS value FROM v
UNION ALL SELECT 'excl', 'Sales Excluding Tax', 'sales_excluding_tax', excl FROM v
UNION ALL SELECT 'qty', 'Quantity Sold', 'quantity_sold', qty FROM v
UNION ALL SELECT 'net', 'Net Sales After Refunds', 'net_sales_after_refunds', incl FROM v
