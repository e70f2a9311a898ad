-- Sums per month, loan type and age group of the borrower, with all subtotals.
WITH f AS (
  SELECT loan_id, transaction_date AS d, amount AS i, 0 AS p, 0 AS r, 0 AS late FROM ledger_entries WHERE lower(rtrim(transaction_type)) = 'interest'
  UNION ALL SELECT loan_id, applied_date, 0, penalty_amount, 0, 0 FROM penalties
  UNION ALL SELECT loan_id, repayment_date, 0, 0, repayment_amount, CASE WHEN is_late THEN 1 ELSE 0 END
  FROM (SELECT loan_id, repayment_date, repayment_amount, is_late FROM repayments
        UNION ALL SELECT loan_id, repayment_date, repayment_amount, is_late FROM repayments_archive)),
x AS (
  SELECT strftime(d, '%Y-%m') AS month, lower(rtrim(l.loan_type)) AS loan_type, b.customer_id AS c, i, p, r, late,
         CASE WHEN 2025 - year(dob) < 30 THEN '<30' WHEN 2025 - year(dob) <= 50 THEN '30-50' ELSE '>50' END AS age_group
  FROM f JOIN loan_accounts l USING (loan_id) JOIN borrowers b ON b.customer_id = l.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(loan_type) = 0 THEN 'loan_type' END,
                 CASE WHEN grouping(age_group) = 0 THEN 'age_group' END) AS level,
       month, loan_type, age_group, sum(i) AS interest, sum(p) AS penalties, sum(r) AS repaid,
       sum(late) AS late_payments, count(DISTINCT c) AS customers
FROM x GROUP BY CUBE (month, loan_type, age_group)
