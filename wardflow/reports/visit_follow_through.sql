-- Prescriptions, orders and payments tied to the patient's last visit of the 24 hours before.
WITH attendances AS (
    SELECT DISTINCT facility_id, patient_id, entered_at
    FROM visits
    WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL AND entered_at IS NOT NULL
), actions (kind, facility_id, patient_id, done_at) AS (
    SELECT 'rx', facility_id, patient_id, entered_at FROM prescriptions WHERE is_valid = 1 AND is_autosave = 0
    UNION ALL
    SELECT 'lab', facility_id, patient_id, entered_at FROM lab_orders WHERE is_valid = 1
    UNION ALL
    SELECT 'payment', facility_id, patient_id, paid_at FROM payments WHERE is_valid = 1 AND payment_status = 1
), owned AS (
    SELECT v.*, min(done_at) FILTER (kind = 'rx') AS first_rx,
           bool_or(kind = 'lab') AS has_lab, bool_or(kind = 'payment') AS has_payment
    FROM actions a
    ASOF JOIN attendances v
        ON v.facility_id = a.facility_id AND v.patient_id = a.patient_id AND v.entered_at <= a.done_at
    WHERE a.done_at <= v.entered_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT facility_id, entered_at::DATE AS day, count(*) AS visit_count, count(first_rx) AS with_rx,
       count(*) FILTER (has_lab) AS with_lab, count(*) FILTER (has_payment) AS with_payment,
       avg(date_diff('us', entered_at, first_rx)) / 6e7 AS mean_rx_wait_minutes
FROM attendances
LEFT JOIN owned USING (facility_id, patient_id, entered_at)
GROUP BY ALL
