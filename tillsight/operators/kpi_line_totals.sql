-- Total quantity and discount over the counted lines.
SELECT CAST(coalesce(sum(qty), 0) AS DOUBLE) AS total_quantity_sold, CAST(coalesce(sum(abs(qty) * price_unit * discount * CAST(0.01 AS DECIMAL(3,2))), 0) AS DOUBLE) AS total_discounts FROM l
