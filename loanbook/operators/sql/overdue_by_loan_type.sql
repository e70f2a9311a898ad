-- Overdue share of all principal per normalised loan type, highest first.
WITH g AS (
  SELECT lower(rtrim(loan_type)) AS loan_type,
         CAST(sum(CASE WHEN lower(rtrim(status)) = 'overdue' THEN loan_amount ELSE 0 END)
              AS DECIMAL(38,2)) AS overdue_amount,
         CAST(sum(loan_amount) AS DECIMAL(38,2)) AS total_amount
  FROM loan_accounts GROUP BY 1),
h AS (SELECT *, CAST(overdue_amount * 100 AS HUGEINT) AS a, CAST(total_amount * 100 AS HUGEINT) AS b FROM g),
q AS (SELECT *, CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) END AS h FROM h)
SELECT loan_type, overdue_amount, total_amount,
       CASE WHEN b <> 0 AND abs(h) < 100000 THEN CAST(CAST(h AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
       AS pct_overdue
FROM q
ORDER BY pct_overdue DESC NULLS LAST, loan_type NULLS FIRST
