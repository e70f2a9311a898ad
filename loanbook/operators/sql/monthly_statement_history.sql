-- The statement of every loan for every month from 2024-01 to 2025-09, each month on its own.
WITH m AS (SELECT CAST(d AS DATE) AS first_day FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) t(d)),
r AS (SELECT loan_id, repayment_date, repayment_amount FROM repayments
      UNION ALL SELECT loan_id, repayment_date, repayment_amount FROM repayments_archive),
rm AS (SELECT loan_id, date_trunc('month', repayment_date) AS mo, sum(repayment_amount) AS s
       FROM r WHERE repayment_date < DATE '2025-10-01' GROUP BY 1, 2),
g AS (
  SELECT l.loan_id, l.loan_amount, m.first_day,
         (SELECT sum(s) FROM rm WHERE rm.loan_id = l.loan_id AND rm.mo < m.first_day) AS before_m,
         (SELECT sum(s) FROM rm WHERE rm.loan_id = l.loan_id AND rm.mo = m.first_day) AS in_m
  FROM loan_accounts l CROSS JOIN m),
lg AS (
  SELECT loan_id, date_trunc('month', transaction_date) AS mo,
         sum(CASE WHEN lower(rtrim(transaction_type)) = 'interest' THEN amount END) AS interest,
         sum(CASE WHEN lower(rtrim(transaction_type)) = 'penalty' THEN amount END) AS penalty
  FROM ledger_entries WHERE transaction_date >= DATE '2024-01-01' AND transaction_date < DATE '2025-10-01'
  GROUP BY 1, 2)
SELECT g.loan_id, strftime(g.first_day, '%Y-%m') AS report_month,
       CAST(g.loan_amount - coalesce(g.before_m, 0) AS DECIMAL(18,2)) AS opening_balance,
       CAST(coalesce(g.in_m, 0) AS DECIMAL(18,2)) AS repayment,
       CAST(coalesce(lg.interest, 0) AS DECIMAL(18,2)) AS interest,
       CAST(coalesce(lg.penalty, 0) AS DECIMAL(18,2)) AS penalty,
       CAST(g.loan_amount - coalesce(g.before_m, 0) - coalesce(g.in_m, 0) + coalesce(lg.interest, 0)
            + coalesce(lg.penalty, 0) AS DECIMAL(18,2)) AS closing_balance
FROM g LEFT JOIN lg ON lg.loan_id = g.loan_id AND lg.mo = g.first_day
