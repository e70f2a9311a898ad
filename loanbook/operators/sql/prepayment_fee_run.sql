-- Per loan: the 2% fee on the remaining principal of prepaid loans settled before their due date.
WITH r AS (SELECT loan_id, repayment_amount FROM repayments
           UNION ALL SELECT loan_id, repayment_amount FROM repayments_archive),
p AS (SELECT loan_id, sum(repayment_amount) AS s FROM r GROUP BY loan_id),
x AS (
  SELECT l.loan_id, l.loan_amount, CAST(coalesce(p.s, 0) AS DECIMAL(38,2)) AS total_paid,
         lower(rtrim(l.status)) AS status, l.due_date
  FROM loan_accounts l LEFT JOIN p ON p.loan_id = l.loan_id),
y AS (
  SELECT *, loan_amount - total_paid AS remaining,
         coalesce(status = 'prepaid', FALSE) AS prepaid,
         coalesce(status = 'prepaid', FALSE) AND loan_amount - total_paid > 0
           AND TIMESTAMP '2025-09-15 12:00:00' < CAST(due_date AS TIMESTAMP) AS applies
  FROM x)
SELECT loan_id, loan_amount, total_paid, status,
       CASE WHEN applies THEN CAST(round(remaining * 0.02, 2) AS DECIMAL(18,2)) END AS penalty_amount,
       CASE WHEN NOT prepaid THEN 'not_prepaid' WHEN applies THEN 'applied' ELSE 'no_penalty' END AS outcome
FROM y
