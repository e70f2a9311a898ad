-- All-time ledger interest as a percent of all principal, per normalised loan type.
WITH i AS (
  SELECT lower(rtrim(l.loan_type)) AS loan_type, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_interest
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' GROUP BY 1),
p AS (
  SELECT lower(rtrim(loan_type)) AS loan_type, CAST(sum(loan_amount) AS DECIMAL(38,2)) AS total_principal
  FROM loan_accounts GROUP BY 1),
h AS (SELECT i.loan_type, total_interest, total_principal,
             CAST(total_interest * 100 AS HUGEINT) AS a, CAST(total_principal * 100 AS HUGEINT) AS b
      FROM i JOIN p ON p.loan_type = i.loan_type),
q AS (SELECT *, CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) END AS h FROM h)
SELECT loan_type, total_interest, total_principal,
       CASE WHEN b <> 0 AND abs(h) < 100000 THEN CAST(CAST(h AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
       AS profit_margin_pct
FROM q
