-- Balance of each loan after each day with ledger entries, disbursements less repayments.
WITH d AS (
  SELECT g.loan_id, l.customer_id, g.transaction_date AS balance_date,
         sum(CASE lower(rtrim(g.transaction_type)) WHEN 'disbursement' THEN g.amount
             WHEN 'repayment' THEN -g.amount ELSE 0 END) AS net_change
  FROM ledger_entries g JOIN loan_accounts l ON l.loan_id = g.loan_id
  WHERE g.transaction_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.loan_id, a.customer_id, a.balance_date, a.net_change, sum(b.net_change) AS balance
FROM d a JOIN d b ON b.loan_id = a.loan_id AND b.balance_date <= a.balance_date
GROUP BY 1, 2, 3, 4
