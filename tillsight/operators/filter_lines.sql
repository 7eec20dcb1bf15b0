-- Ids of the counted lines.
SELECT id AS line_id, order_id FROM l
