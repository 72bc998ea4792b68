-- Billing per facility, day and payment mode name over all arrivals.
SELECT facility_id, day, payment_mode, count(*) AS receipt_count, sum(amount)::DECIMAL(28, 2) AS total_bill,
       max(arrived_at) AS last_arrival
FROM named_receipts
GROUP BY ALL
