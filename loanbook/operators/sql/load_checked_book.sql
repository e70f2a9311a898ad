-- Rows that the declared schema rejects, by the first rule they break; tables load parents first.
WITH b0 AS (
  SELECT customer_id AS key, lower(rtrim(id_card)) AS card,
         CASE WHEN full_name IS NULL THEN 'not_null'
              WHEN length(full_name) > 200 OR length(id_card) > 20 OR length(phone) > 20 OR length(email) > 100
              THEN 'max_length' END AS rule
  FROM borrowers),
b AS (SELECT key, coalesce(rule, CASE WHEN row_number() OVER (PARTITION BY card, rule ORDER BY key) > 1 THEN 'unique' END) AS rule
      FROM b0),
l AS (SELECT loan_id AS key,
             CASE WHEN length(loan_type) > 50 OR length(status) > 20 THEN 'max_length'
                  WHEN customer_id NOT IN (SELECT key FROM b WHERE rule IS NULL) THEN 'foreign_key' END AS rule
      FROM loan_accounts),
lk AS (SELECT key FROM l WHERE rule IS NULL),
s AS (SELECT schedule_id AS key, CASE WHEN loan_id NOT IN (FROM lk) THEN 'foreign_key' END AS rule FROM loan_schedule),
sk AS (SELECT key FROM s WHERE rule IS NULL),
r0 AS (
  SELECT repayment_id AS key, recorded_at,
         CASE WHEN loan_id NOT IN (FROM lk) OR (schedule_id IS NOT NULL AND schedule_id NOT IN (FROM sk)) THEN 'foreign_key' END AS rule
  FROM (SELECT repayment_id, loan_id, schedule_id, recorded_at FROM repayments
        UNION ALL SELECT repayment_id, loan_id, NULL, recorded_at FROM repayments_archive)),
r AS (SELECT key, coalesce(rule, CASE WHEN row_number() OVER (PARTITION BY key, rule ORDER BY recorded_at) > 1 THEN 'unique' END) AS rule
      FROM r0),
rk AS (SELECT key FROM r WHERE rule IS NULL),
p0 AS (
  SELECT penalty_id AS key, recorded_at,
         CASE WHEN length(penalty_type) > 50 THEN 'max_length'
              WHEN loan_id NOT IN (FROM lk) OR (repayment_id IS NOT NULL AND repayment_id NOT IN (FROM rk)) THEN 'foreign_key' END AS rule
  FROM penalties),
p AS (SELECT key, coalesce(rule, CASE WHEN row_number() OVER (PARTITION BY key, rule ORDER BY recorded_at) > 1 THEN 'unique' END) AS rule
      FROM p0),
g0 AS (
  SELECT transaction_id AS key, recorded_at,
         CASE WHEN length(transaction_type) > 50 THEN 'max_length' WHEN loan_id NOT IN (FROM lk) THEN 'foreign_key' END AS rule
  FROM ledger_entries),
g AS (SELECT key, coalesce(rule, CASE WHEN row_number() OVER (PARTITION BY key, rule ORDER BY recorded_at) > 1 THEN 'unique' END) AS rule
      FROM g0)
SELECT 'borrowers' AS "table", key, rule FROM b WHERE rule IS NOT NULL
UNION ALL SELECT 'loan_accounts', key, rule FROM l WHERE rule IS NOT NULL
UNION ALL SELECT 'loan_schedule', key, rule FROM s WHERE rule IS NOT NULL
UNION ALL SELECT 'repayments', key, rule FROM r WHERE rule IS NOT NULL
UNION ALL SELECT 'penalties', key, rule FROM p WHERE rule IS NOT NULL
UNION ALL SELECT 'ledger_entries', key, rule FROM g WHERE rule IS NOT NULL
