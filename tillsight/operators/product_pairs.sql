, b AS (SELECT DISTINCT order_id, product_id FROM l WHERE qty > 0),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS c FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, t.c AS order_count, CAST(t.c AS DOUBLE) / n AS support, CAST(t.c AS DOUBLE) / sa.c AS confidence_a_b,
       CAST(t.c AS DOUBLE) / sb.c AS confidence_b_a, CAST(t.c AS DOUBLE) * n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM t, n, s sa, s sb WHERE sa.product_id = product_a AND sb.product_id = product_b
