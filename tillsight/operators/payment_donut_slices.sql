-- First six donut slices.
, pm AS (SELECT payment_method_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount FROM p GROUP BY payment_method_id),
tot AS (SELECT sum(amount) AS t FROM pm),
r AS (
    SELECT payment_method_id, amount, CASE WHEN t IS NULL OR t = 0 THEN 0.0 ELSE amount / t * 100.0 END AS length,
           row_number() OVER (ORDER BY amount DESC, payment_method_id ASC) AS rn
    FROM pm, tot
)
SELECT CAST(rn - 1 AS INTEGER) AS slice_index, payment_method_id, amount, length,
       25.0 - coalesce(sum(length) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS offset
FROM r WHERE rn <= 6 ORDER BY rn
