-- Valid, paid receipts with a facility and a time, once for every valid entry of their payment mode.
SELECT p.facility_id, p.paid_at::DATE AS day, m.mode_name AS payment_mode, p.amount, p.arrived_at
FROM payments p
JOIN payment_modes m ON m.mode_id = p.mode_id AND m.is_valid = 1
WHERE p.is_valid = 1 AND p.payment_status = 1 AND p.facility_id IS NOT NULL AND p.paid_at IS NOT NULL
