-- Ledger interest and entry count per customer and calendar year.
SELECT l.customer_id, CAST(year(t.transaction_date) AS INTEGER) AS year,
       CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_interest, count(*) AS entries
FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
WHERE lower(rtrim(t.transaction_type)) = 'interest'
GROUP BY 1, 2
