-- Identity values and normalised id-card numbers held by two or more rows.
SELECT 'borrowers' AS "table", 'customer_id' AS "column", CAST(customer_id AS VARCHAR) AS value, count(*) AS n
FROM borrowers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'loan_accounts', 'loan_id', CAST(loan_id AS VARCHAR), count(*)
FROM loan_accounts GROUP BY loan_id HAVING count(*) > 1
UNION ALL SELECT 'loan_schedule', 'schedule_id', CAST(schedule_id AS VARCHAR), count(*)
FROM loan_schedule GROUP BY schedule_id HAVING count(*) > 1
UNION ALL SELECT 'repayments', 'repayment_id', CAST(repayment_id AS VARCHAR), count(*)
FROM (SELECT repayment_id FROM repayments UNION ALL SELECT repayment_id FROM repayments_archive)
GROUP BY repayment_id HAVING count(*) > 1
UNION ALL SELECT 'penalties', 'penalty_id', CAST(penalty_id AS VARCHAR), count(*)
FROM penalties GROUP BY penalty_id HAVING count(*) > 1
UNION ALL SELECT 'ledger_entries', 'transaction_id', CAST(transaction_id AS VARCHAR), count(*)
FROM ledger_entries GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'loan_status_updates', 'update_id', CAST(update_id AS VARCHAR), count(*)
FROM loan_status_updates GROUP BY update_id HAVING count(*) > 1
UNION ALL SELECT 'borrowers', 'id_card', lower(rtrim(id_card)), count(*)
FROM borrowers GROUP BY lower(rtrim(id_card)) HAVING count(*) > 1
