-- Truncated mean days late of late repayments against the instalment each one names.
SELECT CAST(CASE WHEN count(*) > 0
                 THEN sum(date_diff('day', s.due_date, r.repayment_date)) // count(*) END AS INTEGER)
       AS avg_days_late
FROM repayments r
JOIN loan_schedule s ON s.schedule_id = r.schedule_id AND s.loan_id = r.loan_id
                    AND s.due_date <= r.repayment_date
WHERE r.is_late
