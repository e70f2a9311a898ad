-- Per loan: scheduled and paid totals, and whether the loan closes.
WITH d AS (SELECT loan_id, sum(expected_amount) AS s FROM loan_schedule GROUP BY loan_id),
r AS (SELECT loan_id, repayment_amount FROM repayments
      UNION ALL SELECT loan_id, repayment_amount FROM repayments_archive),
p AS (SELECT loan_id, sum(repayment_amount) AS s FROM r GROUP BY loan_id),
x AS (
  SELECT l.loan_id, CAST(coalesce(d.s, 0) AS DECIMAL(38,2)) AS total_due,
         CAST(coalesce(p.s, 0) AS DECIMAL(38,2)) AS total_paid, lower(rtrim(l.status)) AS old_status
  FROM loan_accounts l LEFT JOIN d ON d.loan_id = l.loan_id LEFT JOIN p ON p.loan_id = l.loan_id),
y AS (
  SELECT *, CASE WHEN old_status IN ('closed', 'prepaid') THEN 'already_closed'
                 WHEN old_status IS NOT NULL AND total_paid >= total_due THEN 'closed' ELSE 'not_fully_paid' END AS outcome
  FROM x)
SELECT loan_id, total_due, total_paid, old_status,
       CASE WHEN outcome = 'closed' THEN 'closed' ELSE old_status END AS new_status, outcome
FROM y
