-- Fees of 2024 per borrower and fee type (late_fee, prepayment_fee), 0.00 when none.
WITH t(penalty_type) AS (VALUES ('late_fee'), ('prepayment_fee')),
f AS (
  SELECT l.customer_id, lower(rtrim(p.penalty_type)) AS penalty_type, sum(p.penalty_amount) AS s
  FROM penalties p JOIN loan_accounts l ON l.loan_id = p.loan_id
  WHERE year(p.applied_date) = 2024 GROUP BY 1, 2)
SELECT b.customer_id, t.penalty_type, CAST(coalesce(f.s, 0) AS DECIMAL(18,2)) AS total_penalty
FROM borrowers b CROSS JOIN t
LEFT JOIN f ON f.customer_id = b.customer_id AND f.penalty_type = t.penalty_type
