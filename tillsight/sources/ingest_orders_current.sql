-- The newest valid version of every order.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY write_date DESC) AS rn FROM pos_order
    WHERE state IN ('draft', 'paid', 'done', 'invoiced', 'cancel') AND write_date >= date_order
) WHERE rn = 1
-- standalone
