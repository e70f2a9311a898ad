-- Ledger interest dated in 2024.
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS total_interest_2024
FROM ledger_entries
WHERE lower(rtrim(transaction_type)) = 'interest' AND year(transaction_date) = 2024
