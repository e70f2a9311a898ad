-- Percent of each borrower's repayment rows flagged on time, 0.00 when none.
WITH r AS (
  SELECT loan_id, is_late FROM repayments
  UNION ALL SELECT loan_id, is_late FROM repayments_archive),
c AS (
  SELECT l.customer_id, CAST(count(*) FILTER (WHERE NOT r.is_late) AS HUGEINT) * 10000 AS a,
         CAST(count(*) AS HUGEINT) AS n
  FROM r JOIN loan_accounts l ON l.loan_id = r.loan_id GROUP BY 1)
SELECT b.customer_id,
       CAST(coalesce(CAST((2 * c.a + c.n) // (2 * c.n) AS DECIMAL(18,0)) * 0.01, 0) AS DECIMAL(5,2))
       AS on_time_ratio
FROM borrowers b LEFT JOIN c ON c.customer_id = b.customer_id
