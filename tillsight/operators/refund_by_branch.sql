-- Refunds per branch, top 50.
, g AS (
    SELECT l.config_id AS id, coalesce(any_value(x.name), 'No Branch') AS name,
           CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS refund_amount, CAST(coalesce(sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END), 0) AS DOUBLE) AS refund_quantity, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
    FROM l LEFT JOIN pos_config x ON x.id = l.config_id
    WHERE price_subtotal_incl < 0 OR qty < 0 OR amount_total < 0
    GROUP BY l.config_id
)
SELECT CAST(row_number() OVER (ORDER BY refund_amount DESC, id ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, refund_amount, refund_quantity, order_count
FROM g ORDER BY rank LIMIT 50
