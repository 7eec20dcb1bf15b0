-- One-row refund and discount overview over the counted lines.
SELECT CAST(coalesce(sum(CASE WHEN price_subtotal_incl < 0 THEN -price_subtotal_incl ELSE 0 END), 0) AS DOUBLE) AS total_refund_amount,
       CAST(count(DISTINCT CASE WHEN price_subtotal_incl < 0 OR amount_total < 0 THEN order_id END) AS BIGINT) AS refund_order_count,
       CAST(coalesce(sum(CASE WHEN qty < 0 THEN -qty ELSE 0 END), 0) AS DOUBLE) AS refund_quantity,
       CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS discount_amount,
       CAST(count(DISTINCT CASE WHEN discount > 0 THEN order_id END) AS BIGINT) AS discounted_order_count
FROM l
