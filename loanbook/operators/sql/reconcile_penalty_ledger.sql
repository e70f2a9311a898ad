-- Loans whose fee-table total differs from their ledger fee entries (a missing side counts as 0).
WITH f AS (SELECT loan_id, sum(penalty_amount) AS s FROM penalties GROUP BY loan_id),
g AS (SELECT loan_id, sum(amount) AS s FROM ledger_entries
      WHERE lower(rtrim(transaction_type)) = 'penalty' GROUP BY loan_id)
SELECT coalesce(f.loan_id, g.loan_id) AS loan_id,
       CAST(coalesce(f.s, 0) AS DECIMAL(38,2)) AS fee_total,
       CAST(coalesce(g.s, 0) AS DECIMAL(38,2)) AS ledger_total,
       CAST(coalesce(f.s, 0) - coalesce(g.s, 0) AS DECIMAL(38,2)) AS difference
FROM f FULL OUTER JOIN g ON g.loan_id = f.loan_id
WHERE coalesce(f.s, 0) <> coalesce(g.s, 0)
