-- Payments of a loan spread over its instalments, oldest first.
WITH r AS (
  SELECT loan_id, sum(repayment_amount) AS paid
  FROM (SELECT loan_id, repayment_amount FROM repayments UNION ALL SELECT loan_id, repayment_amount FROM repayments_archive)
  GROUP BY 1),
s AS (
  SELECT s.*, coalesce(r.paid, 0) - coalesce((
           SELECT sum(e.expected_amount) FROM loan_schedule e WHERE e.loan_id = s.loan_id
           AND (e.due_date, e.installment_no, e.schedule_id) < (s.due_date, s.installment_no, s.schedule_id)), 0) AS rest
  FROM loan_schedule s LEFT JOIN r ON r.loan_id = s.loan_id),
p AS (SELECT *, least(expected_amount, greatest(rest, 0)) AS paid_amount FROM s)
SELECT schedule_id, loan_id, due_date, expected_amount, paid_amount, expected_amount - paid_amount AS unpaid_amount,
       CASE WHEN expected_amount > paid_amount AND due_date < DATE '2025-09-15'
            THEN date_diff('day', due_date, DATE '2025-09-15') ELSE 0 END AS days_past_due
FROM p
