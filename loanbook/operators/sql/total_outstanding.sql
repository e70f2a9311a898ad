-- Summed original principal of open loans.
SELECT CAST(sum(loan_amount) AS DECIMAL(38,2)) AS total_outstanding_principal
FROM loan_accounts
WHERE lower(rtrim(status)) <> 'closed'
