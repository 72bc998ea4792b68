-- Current receipts paid within five minutes after one for the same patient, facility, mode and amount.
SELECT receipt_no, lag(receipt_no) OVER charge AS previous_receipt_no, facility_id, patient_id, paid_at, amount
FROM ranked_receipts
WHERE age = 1 AND is_valid = 1 AND payment_status = 1 AND amount > 0
  AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND mode_id IS NOT NULL AND paid_at IS NOT NULL
WINDOW charge AS (PARTITION BY patient_id, facility_id, mode_id, amount ORDER BY paid_at, receipt_no)
QUALIFY paid_at <= lag(paid_at) OVER charge + INTERVAL 300 SECOND
