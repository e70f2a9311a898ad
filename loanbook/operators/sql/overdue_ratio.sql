-- Principal overdue more than 30 days past due, as a percent of active plus overdue principal.
WITH s AS (
  SELECT sum(CASE WHEN lower(rtrim(status)) = 'overdue' AND due_date < DATE '2025-08-16'
                  THEN loan_amount END) AS o,
         sum(CASE WHEN lower(rtrim(status)) IN ('active', 'overdue') THEN loan_amount END) AS t
  FROM loan_accounts)
SELECT CASE WHEN t <> 0 THEN CAST(o * 100 AS DOUBLE) / CAST(t AS DOUBLE) END AS pct_overdue_30d FROM s
