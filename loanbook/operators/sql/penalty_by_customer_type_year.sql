-- Fee total and count per customer, normalised fee type and calendar year.
SELECT l.customer_id, lower(rtrim(p.penalty_type)) AS penalty_type,
       CAST(year(p.applied_date) AS INTEGER) AS year,
       CAST(sum(p.penalty_amount) AS DECIMAL(38,2)) AS total_penalty, count(*) AS fees
FROM penalties p JOIN loan_accounts l ON l.loan_id = p.loan_id
GROUP BY 1, 2, 3
