-- Ten borrowers with the largest open principal.
SELECT b.customer_id, b.full_name,
       CAST(sum(l.loan_amount) AS DECIMAL(38,2)) AS total_outstanding_principal
FROM loan_accounts l JOIN borrowers b ON b.customer_id = l.customer_id
WHERE lower(rtrim(l.status)) <> 'closed'
GROUP BY b.customer_id, b.full_name
ORDER BY total_outstanding_principal DESC, b.customer_id
LIMIT 10
