-- Distinct customers holding at least one open loan.
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS active_borrowers
FROM loan_accounts
WHERE lower(rtrim(status)) <> 'closed'
