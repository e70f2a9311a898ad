-- Mortgage principal times 0.01 against all-time mortgage interest.
WITH i AS (
  SELECT CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_interest
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' AND lower(rtrim(l.loan_type)) = 'mortgage'),
p AS (
  SELECT CAST(sum(loan_amount) * 0.01 AS DECIMAL(38,4)) AS estimated_interest_loss
  FROM loan_accounts WHERE lower(rtrim(loan_type)) = 'mortgage'),
h AS (SELECT total_interest, estimated_interest_loss,
             CAST(estimated_interest_loss * 10000 AS HUGEINT) * 100 AS a,
             CAST(total_interest * 100 AS HUGEINT) AS b
      FROM i CROSS JOIN p),
q AS (SELECT *, CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) END AS h FROM h)
SELECT total_interest, estimated_interest_loss,
       CASE WHEN b <> 0 AND abs(h) < 100000 THEN CAST(CAST(h AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
       AS pct_loss
FROM q
