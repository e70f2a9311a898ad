-- Unweighted mean rate per non-NULL normalised loan type, rounded half away from zero.
WITH g AS (
  SELECT lower(rtrim(loan_type)) AS loan_type, CAST(sum(interest_rate) * 100 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) AS n
  FROM loan_accounts WHERE loan_type IS NOT NULL GROUP BY 1)
SELECT loan_type,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS avg_rate
FROM g
