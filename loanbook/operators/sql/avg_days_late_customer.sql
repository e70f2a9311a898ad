-- Mean days late per borrower over (late repayment, instalment due on or before it) pairs, 0.00 when none.
WITH r AS (
  SELECT loan_id, repayment_date, is_late FROM repayments
  UNION ALL SELECT loan_id, repayment_date, is_late FROM repayments_archive),
d AS (
  SELECT l.customer_id, CAST(sum(date_diff('day', s.due_date, r.repayment_date)) AS HUGEINT) * 100 AS a,
         CAST(count(*) AS HUGEINT) AS n
  FROM r JOIN loan_schedule s ON s.loan_id = r.loan_id AND s.due_date <= r.repayment_date
  JOIN loan_accounts l ON l.loan_id = r.loan_id
  WHERE r.is_late GROUP BY 1)
SELECT b.customer_id,
       CAST(coalesce(CAST(sign(d.a) * ((2 * abs(d.a) + d.n) // (2 * d.n)) AS DECIMAL(18,0)) * 0.01, 0)
            AS DECIMAL(10,2)) AS avg_days_late
FROM borrowers b LEFT JOIN d ON d.customer_id = b.customer_id
