-- Trend line points per local day.
, t AS (SELECT strftime(local_date, '%Y-%m-%d') AS label, CAST(coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS DOUBLE) AS value FROM o GROUP BY 1),
n AS (SELECT count(*) AS n, greatest(1.0, max(value)) AS m FROM t),
r AS (SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS position, label, value FROM t)
SELECT position, label, value,
       CASE WHEN n > 1 THEN position * 300.0 / (n - 1) ELSE 0.0 END AS x,
       90.0 - value / m * 80.0 AS y
FROM r, n ORDER BY position
