-- Three risk reports for each month end, from rows dated up to that day: those that had landed, and all.
WITH m AS (
  SELECT last_day(CAST(d AS date)) AS m FROM generate_series(DATE '2024-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(d)),
g AS (SELECT m, k FROM m, (VALUES (TRUE), (FALSE)) v(k)),
u AS (
  SELECT loan_id, update_id, updated_at, lower(rtrim(status)) AS status,
         max(updated_at) OVER (ORDER BY update_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS landed
  FROM loan_status_updates),
s AS (
  SELECT m, k, loan_id, max(struct_pack(a := updated_at, b := update_id, c := status)) AS w
  FROM g JOIN u ON CAST(updated_at AS date) <= m AND (NOT k OR CAST(landed AS date) <= m)
  WHERE status IS NOT NULL GROUP BY ALL),
l AS (
  SELECT g.m, g.k, l.loan_amount AS x, l.due_date, CASE WHEN s.w IS NULL THEN lower(rtrim(l.status)) ELSE s.w.c END AS status
  FROM g JOIN loan_accounts l ON l.start_date <= g.m LEFT JOIN s ON s.m = g.m AND s.k = g.k AND s.loan_id = l.loan_id),
p AS (
  SELECT loan_id, repayment_date AS d, is_late, recorded_at FROM repayments
  UNION ALL SELECT loan_id, repayment_date, is_late, recorded_at FROM repayments_archive),
f AS (
  SELECT m, k, loan_id, coalesce(bool_or(is_late), FALSE) AS late
  FROM g JOIN p ON d <= m AND (NOT k OR CAST(recorded_at AS date) <= m) GROUP BY ALL),
r AS (
  SELECT m, k, 'overdue_ratio' AS report,
         CAST(sum(x) FILTER (status = 'overdue' AND m - due_date > 30) * 100 AS double) / nullif(CAST(sum(x) AS double), 0) AS v
  FROM l WHERE status IN ('active', 'overdue') GROUP BY ALL
  UNION ALL
  SELECT m, k, 'penalties_trailing', CAST(sum(amount) AS double)
  FROM g JOIN ledger_entries e ON transaction_date <= m AND transaction_date >= m - INTERVAL 12 MONTH
                              AND (NOT k OR CAST(recorded_at AS date) <= m)
  WHERE lower(rtrim(transaction_type)) = 'penalty' GROUP BY ALL
  UNION ALL
  SELECT m, k, 'pct_loans_ever_late', round(count(*) FILTER (late) * 100::decimal(20,6) / count(*), 2) FROM f GROUP BY ALL)
SELECT m.m AS month_end, n.report, max(v) FILTER (k) AS known_value, max(v) FILTER (NOT k) AS restated_value
FROM m CROSS JOIN (VALUES ('overdue_ratio'), ('penalties_trailing'), ('pct_loans_ever_late')) n(report)
LEFT JOIN r ON r.m = m.m AND r.report = n.report GROUP BY ALL
