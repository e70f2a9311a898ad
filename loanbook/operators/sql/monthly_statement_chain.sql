-- Statements that open with the last closing balance, beside those that carry repayments only.
WITH e AS (
  SELECT loan_id, repayment_date AS d, repayment_amount AS r, 0 AS i, 0 AS p FROM repayments
  UNION ALL SELECT loan_id, repayment_date, repayment_amount, 0, 0 FROM repayments_archive
  UNION ALL SELECT loan_id, transaction_date, 0, amount, 0 FROM ledger_entries WHERE lower(rtrim(transaction_type)) = 'interest'
  UNION ALL SELECT loan_id, transaction_date, 0, 0, amount FROM ledger_entries WHERE lower(rtrim(transaction_type)) = 'penalty'),
g AS (
  SELECT l.loan_id, l.loan_amount, CAST(m AS DATE) AS m
  FROM loan_accounts l CROSS JOIN range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) t(m)),
s AS (
  SELECT g.loan_id, g.loan_amount, g.m,
         coalesce(sum(r) FILTER (e.d < g.m), 0) AS r0, coalesce(sum(i + p) FILTER (e.d < g.m), 0) AS ip0,
         coalesce(sum(r) FILTER (e.d >= g.m), 0) AS r1, coalesce(sum(i) FILTER (e.d >= g.m), 0) AS i1,
         coalesce(sum(p) FILTER (e.d >= g.m), 0) AS p1
  FROM g LEFT JOIN e ON e.loan_id = g.loan_id AND e.d < g.m + INTERVAL 1 MONTH
  GROUP BY 1, 2, 3)
SELECT loan_id, strftime(m, '%Y-%m') AS report_month, loan_amount - r0 + ip0 AS opening_balance,
       r1 AS repayment, i1 AS interest, p1 AS penalty, loan_amount - r0 + ip0 - r1 + i1 + p1 AS closing_balance,
       loan_amount - r0 - r1 + i1 + p1 AS standalone_closing
FROM s
