-- Rows written per clustered table: every input row, repeats included.
SELECT 'loans' AS "table", (SELECT count(*) FROM loan_accounts) AS rows
UNION ALL SELECT 'repayments', (SELECT count(*) FROM repayments) + (SELECT count(*) FROM repayments_archive)
UNION ALL SELECT 'ledger', (SELECT count(*) FROM ledger_entries)
