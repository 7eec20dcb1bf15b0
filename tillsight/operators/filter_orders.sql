-- Ids of the orders the filter keeps.
SELECT id AS order_id FROM o
