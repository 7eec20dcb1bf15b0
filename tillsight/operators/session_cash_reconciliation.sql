SELECT s.id AS session_id, s.name AS session_name, coalesce(c.name, 'No Branch') AS branch_name,
       CAST(s.cash_register_balance_start AS DOUBLE) AS opening_balance, CAST(coalesce(t.cash, 0) AS DOUBLE) AS cash_taken,
       CAST(s.cash_register_balance_start + coalesce(t.cash, 0) AS DOUBLE) AS expected_balance,
       CAST(s.cash_register_balance_end_real AS DOUBLE) AS counted_balance,
       CAST(s.cash_register_balance_end_real - s.cash_register_balance_start - coalesce(t.cash, 0) AS DOUBLE) AS difference
FROM pos_session s LEFT JOIN pos_config c ON c.id = s.config_id
LEFT JOIN (SELECT session_id, sum(amount) AS cash FROM p WHERE journal_type = 'cash' GROUP BY session_id) t ON t.session_id = s.id
