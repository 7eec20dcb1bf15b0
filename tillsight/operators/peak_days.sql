-- Sales per ISO weekday, ranked.
, g AS (
    SELECT iso_dow AS day_number, CAST(count(*) AS BIGINT) AS order_count, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS sales_amount
    FROM o GROUP BY 1
)
SELECT day_number,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_number] AS label,
       order_count, sales_amount, sales_amount AS net_sales,
       CASE WHEN (order_count) IS NULL OR (order_count) = 0 THEN 0.0 ELSE CAST(sales_amount AS DOUBLE) / CAST(order_count AS DOUBLE) END AS average_order_value,
       CAST(row_number() OVER (ORDER BY sales_amount DESC, order_count DESC, day_number ASC) AS INTEGER) AS rank
FROM g ORDER BY rank
