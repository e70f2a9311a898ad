-- Truncated mean days late over every (late repayment, instalment due on or before it) pair.
WITH r AS (
  SELECT loan_id, repayment_date, is_late FROM repayments
  UNION ALL SELECT loan_id, repayment_date, is_late FROM repayments_archive)
SELECT CAST(CASE WHEN count(*) > 0
                 THEN sum(date_diff('day', s.due_date, r.repayment_date)) // count(*) END AS INTEGER)
       AS avg_days_late
FROM r JOIN loan_schedule s ON s.loan_id = r.loan_id AND s.due_date <= r.repayment_date
WHERE r.is_late
