-- Mean over (customer, year, month) of the month's mean interest entry, personal loans.
WITH g AS (
  SELECT l.customer_id, year(t.transaction_date) AS y, month(t.transaction_date) AS m,
         CAST(sum(t.amount) AS DOUBLE) / count(*) AS monthly_interest
  FROM ledger_entries t
  JOIN loan_accounts l ON l.loan_id = t.loan_id
  JOIN borrowers b ON b.customer_id = l.customer_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' AND lower(rtrim(l.loan_type)) = 'personal'
  GROUP BY 1, 2, 3)
SELECT CAST(avg(monthly_interest) AS DOUBLE) AS avg_monthly_interest_personal FROM g
