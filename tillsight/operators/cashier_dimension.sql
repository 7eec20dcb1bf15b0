-- standalone
-- Cashier label of every user.
SELECT u.id AS cashier_id, u.login, coalesce(rp.name, u.login) AS cashier_label
FROM res_users u LEFT JOIN res_partner rp ON rp.id = u.partner_id
