-- Payments by type for the KPI cards.
SELECT CAST(coalesce(sum(CASE WHEN method_type = 'cash' THEN amount ELSE 0 END), 0) AS DOUBLE) AS cash_sales,
       CAST(coalesce(sum(CASE WHEN method_type = 'bank' THEN amount ELSE 0 END), 0) AS DOUBLE) AS bank_card_sales,
       CAST(coalesce(sum(CASE WHEN method_type = 'mobile' THEN amount ELSE 0 END), 0) AS DOUBLE) AS mobile_money_sales
FROM p
