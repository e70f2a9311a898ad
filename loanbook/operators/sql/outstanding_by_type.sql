-- Summed original principal of open loans per normalised loan type.
SELECT lower(rtrim(loan_type)) AS loan_type,
       CAST(sum(loan_amount) AS DECIMAL(38,2)) AS total_outstanding_principal
FROM loan_accounts
WHERE lower(rtrim(status)) <> 'closed'
GROUP BY 1
