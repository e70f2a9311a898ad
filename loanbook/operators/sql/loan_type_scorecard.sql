-- Per non-NULL normalised loan type: open principal, mean rate, overdue share and interest margin.
WITH g AS (
  SELECT lower(rtrim(loan_type)) AS loan_type,
         CAST(sum(CASE WHEN lower(rtrim(status)) <> 'closed' THEN loan_amount END) AS DECIMAL(38,2))
           AS total_outstanding_principal,
         CAST(sum(interest_rate) * 100 AS HUGEINT) AS rs, CAST(count(*) AS HUGEINT) AS n,
         CAST(sum(CASE WHEN lower(rtrim(status)) = 'overdue' THEN loan_amount ELSE 0 END) AS DECIMAL(38,2))
           AS overdue_amount,
         CAST(sum(loan_amount) AS DECIMAL(38,2)) AS total_amount
  FROM loan_accounts WHERE loan_type IS NOT NULL GROUP BY 1),
i AS (
  SELECT lower(rtrim(l.loan_type)) AS loan_type, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_interest
  FROM ledger_entries t JOIN loan_accounts l ON l.loan_id = t.loan_id
  WHERE lower(rtrim(t.transaction_type)) = 'interest' GROUP BY 1),
h AS (
  SELECT g.*, i.total_interest,
         CAST(g.overdue_amount * 100 AS HUGEINT) AS oa, CAST(g.total_amount * 100 AS HUGEINT) AS ta,
         CAST(i.total_interest * 100 AS HUGEINT) AS ia
  FROM g LEFT JOIN i ON i.loan_type = g.loan_type),
q AS (
  SELECT *,
         CASE WHEN ta <> 0 THEN sign(oa) * sign(ta) * ((2 * abs(oa) * 10000 + abs(ta)) // (2 * abs(ta))) END AS ho,
         CASE WHEN ta <> 0 THEN sign(ia) * sign(ta) * ((2 * abs(ia) * 10000 + abs(ta)) // (2 * abs(ta))) END AS hi
  FROM h)
SELECT loan_type, total_outstanding_principal,
       CAST(CAST(sign(rs) * ((2 * abs(rs) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS avg_rate,
       overdue_amount, total_amount,
       CASE WHEN ta <> 0 AND abs(ho) < 100000 THEN CAST(CAST(ho AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
         AS pct_overdue,
       total_interest,
       CASE WHEN ta <> 0 AND abs(hi) < 100000 THEN CAST(CAST(hi AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END
         AS profit_margin_pct
FROM q
