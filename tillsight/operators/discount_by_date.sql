-- Discounts per local date, top 20.
, g AS (
    SELECT CAST(0 AS BIGINT) AS id, strftime(local_date, '%Y-%m-%d') AS name, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount
    FROM l WHERE discount > 0 GROUP BY 2
)
SELECT CAST(row_number() OVER (ORDER BY discount_amount DESC, name ASC) AS INTEGER) AS rank, id, name, discount_amount
FROM g ORDER BY rank LIMIT 20
