-- Ledger interest minus fees charged per calendar month that has interest.
WITH i AS (
  SELECT year(transaction_date) AS y, month(transaction_date) AS m, sum(amount) AS interest
  FROM ledger_entries WHERE lower(rtrim(transaction_type)) = 'interest' GROUP BY 1, 2),
f AS (
  SELECT year(applied_date) AS y, month(applied_date) AS m, sum(penalty_amount) AS fees
  FROM penalties GROUP BY 1, 2)
SELECT CAST(i.y AS INTEGER) AS year, CAST(i.m AS INTEGER) AS tran_date,
       CAST(i.interest - coalesce(f.fees, 0) AS DECIMAL(38,2)) AS net_interest_income
FROM i LEFT JOIN f ON f.y = i.y AND f.m = i.m
ORDER BY year NULLS FIRST, tran_date NULLS FIRST
