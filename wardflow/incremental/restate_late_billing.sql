-- Daily totals over all arrivals, beside the totals of those before noon on 2024-03-01.
WITH receipts AS (
    SELECT *, arrived_at < TIMESTAMP '2024-03-01 12:00:00' AS earlier
    FROM payments
    WHERE is_valid = 1 AND payment_status = 1
      AND facility_id IS NOT NULL AND mode_id IS NOT NULL AND paid_at IS NOT NULL
)
SELECT facility_id, paid_at::DATE AS day, mode_id, count(*) AS receipt_count,
       sum(amount)::DECIMAL(28, 2) AS total_bill,
       (sum(amount) FILTER (earlier))::DECIMAL(28, 2) AS previous_total,
       CASE WHEN bool_and(earlier) THEN 'kept' WHEN bool_or(earlier) THEN 'updated' ELSE 'inserted' END AS change
FROM receipts
GROUP BY ALL
