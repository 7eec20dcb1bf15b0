-- Takings per closing key by payment type with the per-method list.
, pm AS (
    SELECT p.local_date AS business_date, bc.name AS branch_name, ss.name AS session_name, coalesce(cc.cashier_name, 'No Cashier') AS cashier_name, p.payment_method_name, p.journal_id, p.method_type, sum(p.amount) AS amount
    FROM p LEFT JOIN pos_config bc ON bc.id = p.config_id
    LEFT JOIN pos_session ss ON ss.id = p.session_id
    LEFT JOIN cashier cc ON cc.user_id = p.user_id
    GROUP BY ALL
)
SELECT business_date, branch_name, session_name, cashier_name,
       CAST(coalesce(sum(CASE WHEN method_type = 'cash' THEN amount ELSE 0 END), 0) AS DOUBLE) AS cash,
       CAST(coalesce(sum(CASE WHEN method_type = 'bank' THEN amount ELSE 0 END), 0) AS DOUBLE) AS bank,
       CAST(coalesce(sum(CASE WHEN method_type = 'mobile' THEN amount ELSE 0 END), 0) AS DOUBLE) AS mobile,
       CAST(coalesce(sum(CASE WHEN method_type = 'other' THEN amount ELSE 0 END), 0) AS DOUBLE) AS other,
       list({'payment_method_name': payment_method_name, 'amount': CAST(amount AS DOUBLE)} ORDER BY payment_method_name, CAST(amount AS DOUBLE)) AS breakdown
FROM pm GROUP BY business_date, branch_name, session_name, cashier_name
