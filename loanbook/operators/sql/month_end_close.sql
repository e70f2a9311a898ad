-- Month-end servicing of September 2025: close outcome, fee outcome and statement closing balance per loan.
WITH d AS (SELECT loan_id, sum(expected_amount) AS s FROM loan_schedule GROUP BY loan_id),
r AS (SELECT loan_id, repayment_date, repayment_amount FROM repayments
      UNION ALL SELECT loan_id, repayment_date, repayment_amount FROM repayments_archive),
p AS (SELECT loan_id, sum(repayment_amount) AS s,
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
  GROUP BY loan_id),
x AS (
  SELECT l.loan_id, l.loan_amount, l.due_date, lower(rtrim(l.status)) AS st,
         coalesce(d.s, 0) AS due, coalesce(p.s, 0) AS paid, p.before_m, p.in_m, lg.interest, lg.penalty
  FROM loan_accounts l LEFT JOIN d ON d.loan_id = l.loan_id LEFT JOIN p ON p.loan_id = l.loan_id
  LEFT JOIN lg ON lg.loan_id = l.loan_id),
y AS (
  SELECT *, CASE WHEN st IN ('closed', 'prepaid') THEN 'already_closed'
                 WHEN st IS NOT NULL AND paid >= due THEN 'closed' ELSE 'not_fully_paid' END AS close_outcome,
         coalesce(st = 'prepaid', FALSE) AND loan_amount - paid > 0
           AND TIMESTAMP '2025-09-15 12:00:00' < CAST(due_date AS TIMESTAMP) AS applies
  FROM x)
SELECT loan_id, close_outcome, CASE WHEN close_outcome = 'closed' THEN 'closed' ELSE st END AS new_status,
       CASE WHEN NOT coalesce(st = 'prepaid', FALSE) THEN 'not_prepaid' WHEN applies THEN 'applied'
            ELSE 'no_penalty' END AS fee_outcome,
       CASE WHEN applies THEN CAST(round((loan_amount - paid) * 0.02, 2) AS DECIMAL(18,2)) END AS penalty_amount,
       CAST(loan_amount - coalesce(before_m, 0) - coalesce(in_m, 0) + coalesce(interest, 0)
            + coalesce(penalty, 0) AS DECIMAL(18,2)) AS closing_balance
FROM y
