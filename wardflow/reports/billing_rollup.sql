-- Paid receipts totalled over every subset of facility, month and mode.
WITH receipts AS (
    SELECT *, date_trunc('month', paid_at)::DATE AS month_start
    FROM payments
    WHERE is_valid = 1 AND payment_status = 1
)
SELECT grouping(facility_id, month_start, mode_id)::INT AS level, facility_id, month_start, mode_id,
       count(*) AS receipt_count, sum(amount)::DECIMAL(28, 2) AS total_bill,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS refund_total
FROM receipts
GROUP BY CUBE (facility_id, month_start, mode_id)
HAVING count(*) > 0
