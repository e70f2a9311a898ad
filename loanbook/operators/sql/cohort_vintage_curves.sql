-- Money repaid and loans ever late, per start month of the loans and month since.
WITH r AS (SELECT loan_id, repayment_date, repayment_amount, is_late FROM repayments
           UNION ALL SELECT loan_id, repayment_date, repayment_amount, is_late FROM repayments_archive),
c AS (SELECT date_trunc('month', start_date) AS cohort, count(*) AS loans, sum(loan_amount) AS principal
      FROM loan_accounts GROUP BY 1),
g AS (SELECT c.*, CAST(d AS DATE) AS m
      FROM c JOIN range(DATE '1990-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) t(d) ON d >= cohort),
p AS (SELECT date_trunc('month', start_date) AS cohort, l.loan_id, repayment_date, repayment_amount, is_late
      FROM r JOIN loan_accounts l ON l.loan_id = r.loan_id)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, date_diff('month', g.cohort, g.m) AS months_on_book, g.loans, g.principal,
       coalesce(sum(p.repayment_amount), 0) AS repaid, count(DISTINCT CASE WHEN p.is_late THEN p.loan_id END) AS late_loans
FROM g LEFT JOIN p ON p.cohort = g.cohort AND p.repayment_date < g.m + INTERVAL 1 MONTH
GROUP BY g.cohort, g.m, g.loans, g.principal
