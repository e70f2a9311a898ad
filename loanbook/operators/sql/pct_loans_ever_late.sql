-- Percent of loans with repayments that were late at least once, rounded half away from zero.
WITH r AS (
  SELECT loan_id, is_late FROM repayments
  UNION ALL SELECT loan_id, is_late FROM repayments_archive),
f AS (SELECT loan_id, max(CAST(is_late AS INTEGER)) AS has_late FROM r GROUP BY loan_id),
c AS (SELECT CAST(count(*) FILTER (WHERE has_late = 1) AS HUGEINT) AS a,
             CAST(count(*) AS HUGEINT) AS b FROM f),
h AS (SELECT b, CASE WHEN b <> 0 THEN (2 * a * 10000 + b) // (2 * b) END AS h FROM c)
SELECT CASE WHEN b <> 0 AND abs(h) < 100000
            THEN CAST(CAST(h AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS pct_loans_with_late
FROM h
