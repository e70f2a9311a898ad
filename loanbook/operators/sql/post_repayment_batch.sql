-- Loans turned overdue by a late payment more than 30 days after any instalment of the loan.
WITH hit AS (
  SELECT DISTINCT r.loan_id
  FROM repayments r JOIN loan_schedule s ON s.loan_id = r.loan_id
  WHERE r.is_late AND date_diff('day', s.due_date, r.repayment_date) > 30)
SELECT l.loan_id, lower(rtrim(l.status)) AS old_status, 'overdue' AS new_status,
       TIMESTAMP '2025-09-15 12:00:00' AS changed_at, CAST(NULL AS VARCHAR) AS changed_by
FROM loan_accounts l JOIN hit ON hit.loan_id = l.loan_id
WHERE l.status IS NOT NULL AND lower(rtrim(l.status)) <> 'overdue'
