-- Every order at the last rate of its company on or before its day.
, rated AS (
    SELECT o.company_id, CAST(date_trunc('month', local_date) AS DATE) AS month, amount_total,
           (SELECT arg_max(r.rate, (r.rate_date, r.id)) FROM res_currency_rate r WHERE r.company_id = o.company_id AND r.rate_date <= o.local_date) AS rate
    FROM o
)
SELECT company_id, month, (SELECT arg_max(r.currency_id, (r.rate_date, r.id)) FROM res_currency_rate r WHERE r.company_id = rated.company_id) AS currency_id,
       count(*) AS order_count, CAST(sum(amount_total) AS DOUBLE) AS net_sales, CAST(coalesce(sum(amount_total * rate), 0) AS DOUBLE) AS group_sales,
       count(*) FILTER (rate IS NULL) AS unconverted_orders
FROM rated GROUP BY company_id, month
