-- Refunds per local date, top 50.
, g AS (
    SELECT CAST(0 AS BIGINT) AS id, strftime(local_date, '%Y-%m-%d') AS name,
           CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS refund_amount, CAST(coalesce(sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END), 0) AS DOUBLE) AS refund_quantity, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
    FROM l WHERE price_subtotal_incl < 0 OR qty < 0 OR amount_total < 0
    GROUP BY 2
)
SELECT CAST(row_number() OVER (ORDER BY refund_amount DESC, name ASC) AS INTEGER) AS rank,
       id, name, refund_amount, refund_quantity, order_count
FROM g ORDER BY rank LIMIT 50
