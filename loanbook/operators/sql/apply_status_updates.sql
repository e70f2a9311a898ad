-- The latest manual update per known loan (ties to the highest update_id) and whether it is logged.
WITH u AS (
  SELECT u.*, row_number() OVER (PARTITION BY u.loan_id ORDER BY u.updated_at DESC, u.update_id DESC,
                                                           lower(rtrim(u.status)) DESC) AS rn
  FROM loan_status_updates u
  WHERE u.status IS NOT NULL AND EXISTS (SELECT 1 FROM loan_accounts l WHERE l.loan_id = u.loan_id))
SELECT u.loan_id, u.update_id, lower(rtrim(l.status)) AS old_status, lower(rtrim(u.status)) AS new_status,
       coalesce(lower(rtrim(l.status)) <> lower(rtrim(u.status)), FALSE) AS logged
FROM u JOIN loan_accounts l ON l.loan_id = u.loan_id
WHERE u.rn = 1
