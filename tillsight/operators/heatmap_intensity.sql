-- Shade of each weekday-hour cell.
, c AS (SELECT iso_dow AS day_number, local_hour AS hour, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS sales_amount FROM o GROUP BY 1, 2),
m AS (SELECT greatest(0.0, max(sales_amount)) AS m FROM c)
SELECT day_number, hour, sales_amount,
       CASE WHEN m > 0 THEN 0.15 + 0.85 * sales_amount / m ELSE 0.15 END AS intensity
FROM c, m
