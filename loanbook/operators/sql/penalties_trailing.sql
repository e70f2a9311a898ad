-- Ledger fees dated on or after 2024-09-15, with no upper bound.
SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS total_penalty_last_12_months
FROM ledger_entries
WHERE lower(rtrim(transaction_type)) = 'penalty' AND transaction_date >= DATE '2024-09-15'
