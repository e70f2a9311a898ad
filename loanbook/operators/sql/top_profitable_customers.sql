-- Five borrowers with the highest interest minus fees, among those with interest entries.
WITH i AS (
  SELECT l.customer_id, sum(t.amount) AS interest
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' GROUP BY 1),
f AS (
  SELECT l.customer_id, sum(p.penalty_amount) AS fees
  FROM penalties p JOIN loan_accounts l ON l.loan_id = p.loan_id GROUP BY 1)
SELECT b.customer_id, b.full_name,
       CAST(i.interest - coalesce(f.fees, 0) AS DECIMAL(38,2)) AS net_profit
FROM borrowers b JOIN i ON i.customer_id = b.customer_id
LEFT JOIN f ON f.customer_id = b.customer_id
ORDER BY net_profit DESC, b.customer_id
LIMIT 5
