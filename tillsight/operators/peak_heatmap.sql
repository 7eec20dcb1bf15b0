-- Orders and sales per weekday-hour cell.
SELECT iso_dow AS day_number, local_hour AS hour, CAST(count(*) AS BIGINT) AS order_count, CAST(coalesce(sum(amount_total), 0) AS DOUBLE) AS sales_amount,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][iso_dow] AS day_label,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][iso_dow] || ' ' || lpad(CAST(local_hour AS VARCHAR), 2, '0') || ':00' AS label
FROM o GROUP BY iso_dow, local_hour
