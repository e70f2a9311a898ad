-- One statement row per loan for September 2025.
WITH r AS (SELECT loan_id, repayment_date, repayment_amount FROM repayments
           UNION ALL SELECT loan_id, repayment_date, repayment_amount FROM repayments_archive),
rp AS (
  SELECT loan_id,
         sum(CASE WHEN repayment_date < DATE '2025-09-01' THEN repayment_amount END) AS before_m,
         sum(CASE WHEN repayment_date >= DATE '2025-09-01' AND repayment_date < DATE '2025-10-01'
                  THEN repayment_amount END) AS in_m
  FROM r GROUP BY loan_id),
lg AS (
  SELECT loan_id,
         sum(CASE WHEN lower(rtrim(transaction_type)) = 'interest' THEN amount END) AS interest,
         sum(CASE WHEN lower(rtrim(transaction_type)) = 'penalty' THEN amount END) AS penalty
  FROM ledger_entries
  WHERE transaction_date >= DATE '2025-09-01' AND transaction_date < DATE '2025-10-01'
  GROUP BY loan_id)
SELECT l.loan_id, '2025-09' AS report_month,
       CAST(l.loan_amount - coalesce(rp.before_m, 0) AS DECIMAL(18,2)) AS opening_balance,
       CAST(coalesce(rp.in_m, 0) AS DECIMAL(18,2)) AS repayment,
       CAST(coalesce(lg.interest, 0) AS DECIMAL(18,2)) AS interest,
       CAST(coalesce(lg.penalty, 0) AS DECIMAL(18,2)) AS penalty,
       CAST(l.loan_amount - coalesce(rp.before_m, 0) - coalesce(rp.in_m, 0) + coalesce(lg.interest, 0)
            + coalesce(lg.penalty, 0) AS DECIMAL(18,2)) AS closing_balance
FROM loan_accounts l LEFT JOIN rp ON rp.loan_id = l.loan_id LEFT JOIN lg ON lg.loan_id = l.loan_id
