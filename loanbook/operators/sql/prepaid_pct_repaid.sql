-- Mean over prepaid loans with repayments of the repaid percent of principal.
WITH r AS (
  SELECT loan_id, repayment_amount FROM repayments
  UNION ALL SELECT loan_id, repayment_amount FROM repayments_archive),
paid AS (SELECT loan_id, sum(repayment_amount) AS total_paid FROM r GROUP BY loan_id)
SELECT CAST(avg(CASE WHEN l.loan_amount <> 0
                     THEN CAST(p.total_paid AS DOUBLE) * 100 / CAST(l.loan_amount AS DOUBLE) END)
            AS DOUBLE) AS avg_pct_principal_repaid
FROM paid p JOIN loan_accounts l ON l.loan_id = p.loan_id
WHERE lower(rtrim(l.status)) = 'prepaid'
