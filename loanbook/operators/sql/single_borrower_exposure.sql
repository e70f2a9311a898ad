-- Borrowers joined by id card, or by name and birth date, over any number of steps, and what they owe.
WITH RECURSIVE b AS (
  SELECT customer_id, nullif(lower(rtrim(id_card)), '') AS card, dob,
         nullif(trim(regexp_replace(lower(nfc_normalize(full_name)), '[\s\p{Z}]+', ' ', 'g')), '') AS name
  FROM borrowers),
k AS (SELECT customer_id, card AS k FROM b WHERE trim(card) <> ''
      UNION ALL SELECT customer_id, name || '|' || dob FROM b WHERE name IS NOT NULL AND dob IS NOT NULL),
e AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM k x JOIN k y ON x.k = y.k),
w AS (SELECT customer_id AS a, customer_id AS b FROM b UNION SELECT w.a, e.b FROM w JOIN e ON e.a = w.b),
p AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS customers FROM w GROUP BY 1),
o AS (SELECT customer_id, sum(loan_amount) AS owed FROM loan_accounts WHERE lower(rtrim(status)) <> 'closed' GROUP BY 1)
SELECT p.customer_id, p.person_id, p.customers,
       (SELECT coalesce(sum(o.owed), 0) FROM w JOIN o ON o.customer_id = w.b WHERE w.a = p.customer_id) AS open_principal
FROM p
