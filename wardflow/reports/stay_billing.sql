-- Each paid receipt goes to the last admitted of the stays that it fits.
WITH kept AS (
    SELECT *
    FROM latest_stays
    WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND admitted_at IS NOT NULL
), receipts AS (
    SELECT *, row_number() OVER () AS delivery FROM payments WHERE is_valid = 1 AND payment_status = 1
), assigned AS (
    SELECT admission_no, delivery, amount
    FROM receipts
    JOIN kept USING (patient_id, facility_id)
    WHERE paid_at BETWEEN admitted_at AND coalesce(discharged_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY admitted_at DESC, admission_no DESC) = 1
)
SELECT admission_no, facility_id, patient_id, count(delivery) AS receipt_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_bill
FROM kept
LEFT JOIN assigned USING (admission_no)
GROUP BY ALL
