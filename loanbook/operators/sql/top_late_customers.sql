-- Ten borrowers with the most late repayments dated in 2024.
WITH r AS (
  SELECT loan_id, repayment_date, is_late FROM repayments
  UNION ALL SELECT loan_id, repayment_date, is_late FROM repayments_archive)
SELECT b.customer_id, b.full_name, count(*) AS late_count
FROM r JOIN loan_accounts l ON l.loan_id = r.loan_id
JOIN borrowers b ON b.customer_id = l.customer_id
WHERE r.is_late AND year(r.repayment_date) = 2024
GROUP BY b.customer_id, b.full_name
ORDER BY late_count DESC, b.customer_id
LIMIT 10
