-- Child rows whose non-NULL reference matches no parent row, per link.
SELECT 'loan_accounts.customer_id' AS "constraint", c.loan_id AS key, c.customer_id AS missing_parent
FROM loan_accounts c WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM borrowers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'loan_schedule.loan_id', c.schedule_id, c.loan_id FROM loan_schedule c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'repayments.loan_id', c.repayment_id, c.loan_id FROM repayments c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'repayments_archive.loan_id', c.repayment_id, c.loan_id FROM repayments_archive c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'penalties.loan_id', c.penalty_id, c.loan_id FROM penalties c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'ledger_entries.loan_id', c.transaction_id, c.loan_id FROM ledger_entries c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'loan_status_updates.loan_id', c.update_id, c.loan_id FROM loan_status_updates c
WHERE c.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_accounts p WHERE p.loan_id = c.loan_id)
UNION ALL SELECT 'repayments.schedule_id', c.repayment_id, c.schedule_id FROM repayments c
WHERE c.schedule_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loan_schedule p WHERE p.schedule_id = c.schedule_id)
UNION ALL SELECT 'penalties.repayment_id', c.penalty_id, c.repayment_id FROM penalties c
WHERE c.repayment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM repayments p WHERE p.repayment_id = c.repayment_id)
  AND NOT EXISTS (SELECT 1 FROM repayments_archive p WHERE p.repayment_id = c.repayment_id)
