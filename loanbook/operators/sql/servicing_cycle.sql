-- Loans, principal and fees per status at the start and after each servicing job.
WITH t0 AS (SELECT loan_id, loan_amount, due_date, lower(rtrim(status)) AS status FROM loan_accounts),
u AS (
  SELECT loan_id, arg_max(lower(rtrim(status)), (updated_at, update_id, lower(rtrim(status)))) AS status
  FROM loan_status_updates WHERE status IS NOT NULL GROUP BY 1),
t1 AS (SELECT t0.* REPLACE (coalesce(u.status, t0.status) AS status) FROM t0 LEFT JOIN u ON u.loan_id = t0.loan_id),
hit AS (
  SELECT DISTINCT r.loan_id FROM repayments r JOIN loan_schedule s ON s.loan_id = r.loan_id
  WHERE r.is_late AND date_diff('day', s.due_date, r.repayment_date) > 30),
t2 AS (
  SELECT * REPLACE (CASE WHEN status IS NOT NULL AND loan_id IN (FROM hit) THEN 'overdue' ELSE status END AS status) FROM t1),
paid AS (
  SELECT loan_id, sum(repayment_amount) AS paid
  FROM (SELECT loan_id, repayment_amount FROM repayments UNION ALL SELECT loan_id, repayment_amount FROM repayments_archive)
  GROUP BY 1),
due AS (SELECT loan_id, sum(expected_amount) AS due FROM loan_schedule GROUP BY 1),
t3 AS (
  SELECT t2.* REPLACE (CASE WHEN status <> 'prepaid' AND coalesce(paid, 0) >= coalesce(due, 0) THEN 'closed' ELSE status END AS status),
         coalesce(paid, 0) AS paid
  FROM t2 LEFT JOIN paid ON paid.loan_id = t2.loan_id LEFT JOIN due ON due.loan_id = t2.loan_id),
f AS (SELECT loan_id, sum(penalty_amount) AS fees FROM penalties GROUP BY 1),
fee AS (
  SELECT loan_id, round((loan_amount - paid) * 0.02, 2) AS fee FROM t3
  WHERE status = 'prepaid' AND loan_amount > paid AND due_date > TIMESTAMP '2025-09-15 12:00:00'),
stages AS (
  SELECT 0 AS stage, loan_id, loan_amount, status FROM t0 UNION ALL SELECT 1, loan_id, loan_amount, status FROM t1
  UNION ALL SELECT 2, loan_id, loan_amount, status FROM t2 UNION ALL SELECT 3, loan_id, loan_amount, status FROM t3
  UNION ALL SELECT 4, loan_id, loan_amount, status FROM t3)
SELECT stage, status, count(*) AS loans, sum(loan_amount) AS principal,
       coalesce(sum(f.fees), 0) + coalesce(sum(fee.fee) FILTER (stage = 4), 0) AS fees
FROM stages LEFT JOIN f ON f.loan_id = stages.loan_id LEFT JOIN fee ON fee.loan_id = stages.loan_id
GROUP BY 1, 2
