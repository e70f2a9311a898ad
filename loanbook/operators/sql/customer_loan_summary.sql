-- Per borrower: open principal, a year of nominal interest on open loans and all fees, each loan paired with each of its fees.
SELECT b.customer_id, b.full_name,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(l.status)) <> 'closed' THEN l.loan_amount ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS total_principal,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(l.status)) <> 'closed'
                              THEN l.loan_amount * l.interest_rate * 0.01 ELSE 0 END), 0)
            AS DECIMAL(38,6)) AS total_interest,
       CAST(coalesce(sum(p.penalty_amount), 0) AS DECIMAL(38,2)) AS total_penalty
FROM borrowers b
LEFT JOIN loan_accounts l ON l.customer_id = b.customer_id
LEFT JOIN penalties p ON p.loan_id = l.loan_id
GROUP BY b.customer_id, b.full_name
