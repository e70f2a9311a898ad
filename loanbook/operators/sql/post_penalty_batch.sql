-- One alert per fee strictly above a tenth of its loan's principal.
SELECT p.loan_id, p.penalty_id,
       'Penalty exceeds 10% of loan principal. Penalty: ' || CAST(p.penalty_amount AS VARCHAR)
         || ' / Loan principal: ' || CAST(l.loan_amount AS VARCHAR) AS alert_message,
       TIMESTAMP '2025-09-15 12:00:00' AS created_at
FROM penalties p JOIN loan_accounts l ON l.loan_id = p.loan_id
WHERE p.penalty_amount > l.loan_amount * 0.1
