-- The borrower with the most open loans, then the larger summed principal.
SELECT b.customer_id, b.full_name, count(*) AS loan_count,
       CAST(sum(l.loan_amount) AS DECIMAL(38,2)) AS total_outstanding
FROM loan_accounts l JOIN borrowers b ON b.customer_id = l.customer_id
WHERE lower(rtrim(l.status)) <> 'closed'
GROUP BY b.customer_id, b.full_name
ORDER BY loan_count DESC, total_outstanding DESC, b.customer_id
LIMIT 1
