-- Sentence naming the leading branch.
, b AS (
    SELECT o.config_id, pc.name, coalesce(sum(CASE WHEN amount_total >= 0 THEN amount_total ELSE 0 END), 0) AS s
    FROM o JOIN pos_config pc ON pc.id = o.config_id GROUP BY o.config_id, pc.name
),
t AS (SELECT * FROM b ORDER BY s DESC, config_id ASC LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM b) = 0 THEN 'No branch sales in selected period'
            ELSE (SELECT name || ' leads with ' || regexp_replace(CAST(CAST(round(s, 2) AS DECIMAL(38,2)) AS VARCHAR), '0$$', '')
                         || ' sales across ' || CAST((SELECT count(*) FROM b) AS VARCHAR) || ' branch(es)' FROM t)
       END AS summary
