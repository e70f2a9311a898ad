-- Each delivered repayment with is_partial set when it pays less than its named instalment.
SELECT r.repayment_id, r.recorded_at, r.schedule_id, r.repayment_amount,
       CASE WHEN s.schedule_id IS NOT NULL AND r.repayment_amount < s.expected_amount THEN TRUE
            ELSE r.is_partial END AS is_partial
FROM repayments r LEFT JOIN loan_schedule s ON s.schedule_id = r.schedule_id
