-- Mean age per loan type over open personal and mortgage loans, truncated.
SELECT lower(rtrim(l.loan_type)) AS loan_type,
       CAST(CASE WHEN count(2025 - year(b.dob)) > 0
                 THEN sum(2025 - year(b.dob)) // count(2025 - year(b.dob)) END AS INTEGER) AS avg_age
FROM loan_accounts l JOIN borrowers b ON b.customer_id = l.customer_id
WHERE lower(rtrim(l.status)) <> 'closed'
  AND lower(rtrim(l.loan_type)) IN ('personal', 'mortgage')
GROUP BY 1
