-- Rows read and distinct rows written per typed table, after merging repayments and normalising codes.
SELECT 'borrowers' AS "table", (SELECT count(*) FROM borrowers) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowers)) AS rows_written
UNION ALL SELECT 'loan_accounts', (SELECT count(*) FROM loan_accounts),
       (SELECT count(*) FROM (SELECT DISTINCT loan_id, customer_id, lower(rtrim(loan_type)), loan_amount,
               interest_rate, start_date, due_date, lower(rtrim(status)) FROM loan_accounts))
UNION ALL SELECT 'loan_schedule', (SELECT count(*) FROM loan_schedule),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_schedule))
UNION ALL SELECT 'repayments',
       (SELECT count(*) FROM repayments) + (SELECT count(*) FROM repayments_archive),
       (SELECT count(*) FROM (
          SELECT repayment_id, loan_id, repayment_date, repayment_amount, is_late, is_partial, schedule_id,
                 recorded_at FROM repayments
          UNION
          SELECT repayment_id, loan_id, repayment_date, repayment_amount, is_late, NULL, NULL, recorded_at
          FROM repayments_archive))
UNION ALL SELECT 'penalties', (SELECT count(*) FROM penalties),
       (SELECT count(*) FROM (SELECT DISTINCT penalty_id, loan_id, repayment_id, penalty_amount,
               lower(rtrim(penalty_type)), applied_date, recorded_at FROM penalties))
UNION ALL SELECT 'ledger_entries', (SELECT count(*) FROM ledger_entries),
       (SELECT count(*) FROM (SELECT DISTINCT transaction_id, loan_id, lower(rtrim(transaction_type)), amount,
               transaction_date, recorded_at FROM ledger_entries))
UNION ALL SELECT 'loan_status_updates', (SELECT count(*) FROM loan_status_updates),
       (SELECT count(*) FROM (SELECT DISTINCT update_id, loan_id, lower(rtrim(status)), updated_at, updated_by
               FROM loan_status_updates))
