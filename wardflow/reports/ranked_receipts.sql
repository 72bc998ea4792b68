-- The rows of each receipt, numbered from its latest version on.
SELECT *, row_number() OVER (
    PARTITION BY receipt_no
    ORDER BY arrived_at DESC, patient_id DESC NULLS LAST, facility_id DESC NULLS LAST,
             is_valid DESC NULLS LAST, paid_at DESC NULLS LAST, amount DESC NULLS LAST,
             mode_id DESC NULLS LAST, payment_status DESC NULLS LAST
) AS age
FROM payments
