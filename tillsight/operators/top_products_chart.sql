-- Bar widths of the first 12 products.
, g AS (SELECT product_id, CAST(coalesce(sum(price_subtotal_incl), 0) AS DOUBLE) AS value, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS q FROM l GROUP BY product_id),
t AS (SELECT *, row_number() OVER (ORDER BY value DESC, q DESC, product_id ASC) AS rn FROM g ORDER BY rn LIMIT 12),
m AS (SELECT greatest(0.0, max(value)) AS m FROM t)
SELECT CAST(rn - 1 AS INTEGER) AS position, product_id, value,
       CASE WHEN m > 0 THEN greatest(value / m * 100.0, 2.0) ELSE 0.0 END AS width
FROM t, m ORDER BY position
