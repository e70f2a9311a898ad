-- Normalised code values outside the documented lists, NULL included, with their row counts.
SELECT 'loan_accounts' AS "table", 'loan_type' AS "column", lower(rtrim(loan_type)) AS value, count(*) AS n
FROM loan_accounts WHERE loan_type IS NULL OR lower(rtrim(loan_type)) NOT IN ('personal', 'mortgage', 'business')
GROUP BY 3
UNION ALL SELECT 'loan_accounts', 'status', lower(rtrim(status)), count(*)
FROM loan_accounts WHERE status IS NULL OR lower(rtrim(status)) NOT IN ('active', 'closed', 'overdue', 'prepaid')
GROUP BY 3
UNION ALL SELECT 'penalties', 'penalty_type', lower(rtrim(penalty_type)), count(*)
FROM penalties WHERE penalty_type IS NULL OR lower(rtrim(penalty_type)) NOT IN ('late_fee', 'prepayment_fee')
GROUP BY 3
UNION ALL SELECT 'ledger_entries', 'transaction_type', lower(rtrim(transaction_type)), count(*)
FROM ledger_entries WHERE transaction_type IS NULL OR lower(rtrim(transaction_type))
  NOT IN ('disbursement', 'repayment', 'penalty', 'interest', 'adjustment')
GROUP BY 3
UNION ALL SELECT 'loan_status_updates', 'status', lower(rtrim(status)), count(*)
FROM loan_status_updates WHERE status IS NULL OR lower(rtrim(status)) NOT IN ('active', 'closed', 'overdue', 'prepaid')
GROUP BY 3
