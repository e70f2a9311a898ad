-- Periods of unchanged status: the stored status, then each update that changes it.
WITH u AS (
  SELECT loan_id, updated_at, lower(rtrim(status)) AS status,
         row_number() OVER (PARTITION BY loan_id, updated_at ORDER BY update_id DESC, lower(rtrim(status)) DESC) AS k
  FROM loan_status_updates WHERE status IS NOT NULL),
s AS (
  SELECT loan_id, lower(rtrim(status)) AS status, CAST(NULL AS TIMESTAMP) AS valid_from FROM loan_accounts
  UNION ALL SELECT loan_id, status, updated_at FROM u WHERE k = 1 AND loan_id IN (SELECT loan_id FROM loan_accounts)),
c AS (
  SELECT *, lag(status) OVER w AS before FROM s
  WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST))
SELECT loan_id, status, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM c WHERE valid_from IS NULL OR status IS DISTINCT FROM before
