-- Borrower with the most late repayments, each counted once, with the fees linked to them.
WITH r AS (
  SELECT repayment_id, loan_id, is_late FROM repayments
  UNION ALL SELECT repayment_id, loan_id, is_late FROM repayments_archive),
fee AS (SELECT repayment_id, sum(penalty_amount) AS amt FROM penalties GROUP BY repayment_id)
SELECT b.customer_id, b.full_name, count(*) AS late_count,
       CAST(coalesce(sum(fee.amt), 0) AS DECIMAL(38,2)) AS total_penalty_paid
FROM r
JOIN loan_accounts l ON l.loan_id = r.loan_id
JOIN borrowers b ON b.customer_id = l.customer_id
LEFT JOIN fee ON fee.repayment_id = r.repayment_id
WHERE r.is_late
GROUP BY b.customer_id, b.full_name
ORDER BY late_count DESC, total_penalty_paid DESC, b.customer_id
LIMIT 1
