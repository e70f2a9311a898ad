-- Overdue against total principal per borrower age band.
WITH g AS (
  SELECT CASE WHEN 2025 - year(b.dob) < 30 THEN '<30'
              WHEN 2025 - year(b.dob) BETWEEN 30 AND 50 THEN '30-50' ELSE '>50' END AS age_group,
         CAST(sum(CASE WHEN lower(rtrim(l.status)) = 'overdue' THEN l.loan_amount ELSE 0 END)
              AS DECIMAL(38,2)) AS overdue_amount,
         CAST(sum(l.loan_amount) AS DECIMAL(38,2)) AS total_amount
  FROM loan_accounts l JOIN borrowers b ON b.customer_id = l.customer_id
  GROUP BY 1),
h AS (SELECT *, CAST(overdue_amount * 100 AS HUGEINT) AS a, CAST(total_amount * 100 AS HUGEINT) AS b FROM g),
q AS (SELECT *, CASE WHEN b <> 0 THEN sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) END AS h FROM h)
SELECT age_group, overdue_amount, total_amount,
       CASE WHEN b <> 0 AND abs(h) < 100000 THEN CAST(CAST(h AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
       AS pct_overdue
FROM q
