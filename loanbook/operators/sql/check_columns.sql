-- Rows breaking a declared NOT NULL or maximum length, one row per broken column.
SELECT 'borrowers' AS "table", customer_id AS key, c AS "column", r AS rule FROM (
  SELECT customer_id, 'customer_id' AS c, 'not_null' AS r FROM borrowers WHERE customer_id IS NULL
  UNION ALL SELECT customer_id, 'full_name', 'not_null' FROM borrowers WHERE full_name IS NULL
  UNION ALL SELECT customer_id, 'full_name', 'max_length' FROM borrowers WHERE length(full_name) > 200
  UNION ALL SELECT customer_id, 'id_card', 'max_length' FROM borrowers WHERE length(id_card) > 20
  UNION ALL SELECT customer_id, 'phone', 'max_length' FROM borrowers WHERE length(phone) > 20
  UNION ALL SELECT customer_id, 'email', 'max_length' FROM borrowers WHERE length(email) > 100)
UNION ALL
SELECT 'loan_accounts', loan_id, c, r FROM (
  SELECT loan_id, 'loan_id' AS c, 'not_null' AS r FROM loan_accounts WHERE loan_id IS NULL
  UNION ALL SELECT loan_id, 'customer_id', 'not_null' FROM loan_accounts WHERE customer_id IS NULL
  UNION ALL SELECT loan_id, 'loan_amount', 'not_null' FROM loan_accounts WHERE loan_amount IS NULL
  UNION ALL SELECT loan_id, 'interest_rate', 'not_null' FROM loan_accounts WHERE interest_rate IS NULL
  UNION ALL SELECT loan_id, 'start_date', 'not_null' FROM loan_accounts WHERE start_date IS NULL
  UNION ALL SELECT loan_id, 'due_date', 'not_null' FROM loan_accounts WHERE due_date IS NULL
  UNION ALL SELECT loan_id, 'loan_type', 'max_length' FROM loan_accounts WHERE length(loan_type) > 50
  UNION ALL SELECT loan_id, 'status', 'max_length' FROM loan_accounts WHERE length(status) > 20)
UNION ALL
SELECT 'loan_schedule', schedule_id, c, r FROM (
  SELECT schedule_id, 'schedule_id' AS c, 'not_null' AS r FROM loan_schedule WHERE schedule_id IS NULL
  UNION ALL SELECT schedule_id, 'loan_id', 'not_null' FROM loan_schedule WHERE loan_id IS NULL
  UNION ALL SELECT schedule_id, 'installment_no', 'not_null' FROM loan_schedule WHERE installment_no IS NULL
  UNION ALL SELECT schedule_id, 'due_date', 'not_null' FROM loan_schedule WHERE due_date IS NULL
  UNION ALL SELECT schedule_id, 'expected_amount', 'not_null' FROM loan_schedule WHERE expected_amount IS NULL)
UNION ALL
SELECT 'repayments', repayment_id, c, r FROM (
  SELECT repayment_id, 'repayment_id' AS c, 'not_null' AS r FROM repayments WHERE repayment_id IS NULL
  UNION ALL SELECT repayment_id, 'loan_id', 'not_null' FROM repayments WHERE loan_id IS NULL
  UNION ALL SELECT repayment_id, 'repayment_date', 'not_null' FROM repayments WHERE repayment_date IS NULL
  UNION ALL SELECT repayment_id, 'repayment_amount', 'not_null' FROM repayments WHERE repayment_amount IS NULL)
UNION ALL
SELECT 'repayments_archive', repayment_id, c, r FROM (
  SELECT repayment_id, 'repayment_id' AS c, 'not_null' AS r FROM repayments_archive WHERE repayment_id IS NULL
  UNION ALL SELECT repayment_id, 'loan_id', 'not_null' FROM repayments_archive WHERE loan_id IS NULL
  UNION ALL SELECT repayment_id, 'repayment_date', 'not_null' FROM repayments_archive WHERE repayment_date IS NULL
  UNION ALL SELECT repayment_id, 'repayment_amount', 'not_null' FROM repayments_archive WHERE repayment_amount IS NULL)
UNION ALL
SELECT 'penalties', penalty_id, c, r FROM (
  SELECT penalty_id, 'penalty_id' AS c, 'not_null' AS r FROM penalties WHERE penalty_id IS NULL
  UNION ALL SELECT penalty_id, 'loan_id', 'not_null' FROM penalties WHERE loan_id IS NULL
  UNION ALL SELECT penalty_id, 'penalty_amount', 'not_null' FROM penalties WHERE penalty_amount IS NULL
  UNION ALL SELECT penalty_id, 'penalty_type', 'max_length' FROM penalties WHERE length(penalty_type) > 50)
UNION ALL
SELECT 'ledger_entries', transaction_id, c, r FROM (
  SELECT transaction_id, 'transaction_id' AS c, 'not_null' AS r FROM ledger_entries WHERE transaction_id IS NULL
  UNION ALL SELECT transaction_id, 'loan_id', 'not_null' FROM ledger_entries WHERE loan_id IS NULL
  UNION ALL SELECT transaction_id, 'amount', 'not_null' FROM ledger_entries WHERE amount IS NULL
  UNION ALL SELECT transaction_id, 'transaction_type', 'max_length' FROM ledger_entries
            WHERE length(transaction_type) > 50)
