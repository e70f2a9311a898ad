-- One profile row per borrower: fanned loan summary, 2024 interest, mean days late, on-time ratio.
WITH s AS (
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
  GROUP BY b.customer_id, b.full_name),
i AS (
  SELECT l.customer_id, sum(t.amount) AS v
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' AND year(t.transaction_date) = 2024
  GROUP BY 1),
r AS (
  SELECT loan_id, repayment_date, is_late FROM repayments
  UNION ALL SELECT loan_id, repayment_date, is_late FROM repayments_archive),
d AS (
  SELECT l.customer_id, CAST(sum(date_diff('day', sc.due_date, r.repayment_date)) AS HUGEINT) * 100 AS a,
         CAST(count(*) AS HUGEINT) AS n
  FROM r JOIN loan_schedule sc ON sc.loan_id = r.loan_id AND sc.due_date <= r.repayment_date
  JOIN loan_accounts l ON l.loan_id = r.loan_id
  WHERE r.is_late GROUP BY 1),
c AS (
  SELECT l.customer_id, CAST(count(*) FILTER (WHERE NOT r.is_late) AS HUGEINT) * 10000 AS a,
         CAST(count(*) AS HUGEINT) AS n
  FROM r JOIN loan_accounts l ON l.loan_id = r.loan_id GROUP BY 1)
SELECT s.customer_id, s.full_name, s.total_principal, s.total_interest, s.total_penalty,
       CAST(coalesce(i.v, 0) AS DECIMAL(18,2)) AS interest_paid_2024,
       CAST(coalesce(CAST(sign(d.a) * ((2 * abs(d.a) + d.n) // (2 * d.n)) AS DECIMAL(18,0)) * 0.01, 0)
            AS DECIMAL(10,2)) AS avg_days_late,
       CAST(coalesce(CAST((2 * c.a + c.n) // (2 * c.n) AS DECIMAL(18,0)) * 0.01, 0) AS DECIMAL(5,2))
       AS on_time_ratio
FROM s
LEFT JOIN i ON i.customer_id = s.customer_id
LEFT JOIN d ON d.customer_id = s.customer_id
LEFT JOIN c ON c.customer_id = s.customer_id
