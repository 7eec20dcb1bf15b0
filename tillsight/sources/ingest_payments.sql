-- standalone
-- Payments once per id with known-method and known-order flags.
SELECT p.*, p.payment_method_id IN (SELECT id FROM pos_payment_method) AS known_method,
       p.pos_order_id IN (SELECT id FROM pos_order) AS known_order
FROM (SELECT DISTINCT * FROM pos_payment) p
