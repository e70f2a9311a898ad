-- Stage of arrears of each loan at each month end, from payments that cover the oldest instalments first, and the moves between.
WITH m AS (
  SELECT last_day(CAST(d AS date)) AS m FROM generate_series(DATE '2023-12-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(d)),
i AS (
  SELECT loan_id, due_date, expected_amount AS x,
         sum(expected_amount) OVER (PARTITION BY loan_id ORDER BY due_date, installment_no, schedule_id) AS c
  FROM loan_schedule),
p AS (
  SELECT m, loan_id, sum(a) AS p
  FROM m JOIN (SELECT loan_id, repayment_date AS d, repayment_amount AS a FROM repayments
               UNION ALL SELECT loan_id, repayment_date, repayment_amount FROM repayments_archive) ON d <= m GROUP BY ALL),
d AS (
  SELECT m.m, i.loan_id, max(m.m - due_date) AS days
  FROM m JOIN i ON due_date < m.m LEFT JOIN p ON p.m = m.m AND p.loan_id = i.loan_id
  WHERE x - least(x, greatest(coalesce(p, 0) - (c - x), 0)) > 0 GROUP BY ALL),
s AS (
  SELECT m.m, l.loan_id, loan_amount, start_date,
         CASE WHEN coalesce(days, 0) = 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
              WHEN days <= 90 THEN '61-90' ELSE 'over 90' END AS stage
  FROM m CROSS JOIN loan_accounts l LEFT JOIN d ON d.m = m.m AND d.loan_id = l.loan_id)
SELECT strftime(t.m, '%Y-%m') AS month, CASE WHEN t.start_date < date_trunc('month', t.m) THEN f.stage END AS from_stage,
       t.stage AS to_stage, count(*) AS loans, sum(t.loan_amount) AS principal
FROM s t JOIN s f ON f.loan_id = t.loan_id AND f.m = last_day(t.m - INTERVAL 1 MONTH)
WHERE t.start_date <= t.m GROUP BY ALL
