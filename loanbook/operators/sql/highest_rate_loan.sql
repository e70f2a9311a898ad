-- The loan with the highest interest rate, any status.
SELECT loan_id, interest_rate FROM loan_accounts
ORDER BY interest_rate DESC, loan_id
LIMIT 1
