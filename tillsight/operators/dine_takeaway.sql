-- Dine-in vs takeaway by the takeaway flag.
SELECT CAST(coalesce(sum(CASE WHEN takeaway THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS takeaway_sales,
       CAST(coalesce(sum(CASE WHEN NOT takeaway THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS dine_in_sales,
       CAST(count(*) AS BIGINT) AS order_count, true AS available, 'takeaway' AS source
FROM o
