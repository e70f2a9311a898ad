-- Ledger interest of 2024 per borrower, 0.00 when none.
WITH i AS (
  SELECT l.customer_id, sum(t.amount) AS s
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' AND year(t.transaction_date) = 2024
  GROUP BY 1)
SELECT b.customer_id, CAST(coalesce(i.s, 0) AS DECIMAL(18,2)) AS total_interest
FROM borrowers b LEFT JOIN i ON i.customer_id = b.customer_id
