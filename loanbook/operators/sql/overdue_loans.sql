-- Loans overdue, or open and due before 2025-09-15 12:00, with days from the due date to 2025-09-15.
SELECT l.loan_id, l.customer_id, b.full_name, l.loan_type, l.loan_amount, l.start_date, l.due_date,
       l.status, CAST(date_diff('day', l.due_date, DATE '2025-09-15') AS INTEGER) AS days_overdue
FROM loan_accounts l JOIN borrowers b ON b.customer_id = l.customer_id
WHERE lower(rtrim(l.status)) = 'overdue'
   OR (lower(rtrim(l.status)) <> 'closed' AND CAST(l.due_date AS TIMESTAMP) < TIMESTAMP '2025-09-15 12:00:00')
