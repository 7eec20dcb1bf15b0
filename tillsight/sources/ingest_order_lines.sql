-- standalone
-- Lines once per id with known-product and known-order flags.
SELECT l.*, l.product_id IN (SELECT id FROM product_product) AS known_product,
       l.order_id IN (SELECT id FROM pos_order) AS known_order
FROM (SELECT DISTINCT * FROM pos_order_line) l
