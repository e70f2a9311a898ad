-- Headline figures in one row: active borrowers, open principal, punctuality, overdue share, trailing ledger fees.
WITH lo AS (
  SELECT CAST(count(DISTINCT customer_id) FILTER (WHERE lower(rtrim(status)) <> 'closed') AS BIGINT)
           AS active_borrowers,
         CAST(sum(loan_amount) FILTER (WHERE lower(rtrim(status)) <> 'closed') AS DECIMAL(38,2))
           AS total_outstanding_principal,
         sum(CASE WHEN lower(rtrim(status)) = 'overdue' AND due_date < DATE '2025-08-16'
                  THEN loan_amount END) AS o,
         sum(CASE WHEN lower(rtrim(status)) IN ('active', 'overdue') THEN loan_amount END) AS t
  FROM loan_accounts),
r AS (
  SELECT loan_id, is_late FROM repayments
  UNION ALL SELECT loan_id, is_late FROM repayments_archive),
f AS (SELECT loan_id, max(CAST(is_late AS INTEGER)) AS has_late FROM r GROUP BY loan_id),
c AS (SELECT CAST(count(*) FILTER (WHERE has_late = 0) AS HUGEINT) * 10000 AS a0,
             CAST(count(*) FILTER (WHERE has_late = 1) AS HUGEINT) * 10000 AS a1,
             CAST(count(*) AS HUGEINT) AS b FROM f),
fee AS (
  SELECT CAST(sum(amount) AS DECIMAL(38,2)) AS total_penalty_last_12_months
  FROM ledger_entries
  WHERE lower(rtrim(transaction_type)) = 'penalty' AND transaction_date >= DATE '2024-09-15')
SELECT lo.active_borrowers, lo.total_outstanding_principal,
       CASE WHEN c.b <> 0 THEN CAST(CAST((2 * c.a0 + c.b) // (2 * c.b) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
         AS pct_on_time_loans,
       CASE WHEN c.b <> 0 THEN CAST(CAST((2 * c.a1 + c.b) // (2 * c.b) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
         AS pct_loans_with_late,
       CASE WHEN lo.t <> 0 THEN CAST(lo.o * 100 AS DOUBLE) / CAST(lo.t AS DOUBLE) END AS pct_overdue_30d,
       fee.total_penalty_last_12_months
FROM lo CROSS JOIN c CROSS JOIN fee
