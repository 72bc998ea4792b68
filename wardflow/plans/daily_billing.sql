-- Money received per facility, day and payment mode name.
SELECT facility_id, day, payment_mode, sum(amount)::DECIMAL(28, 2) AS total_bill
FROM named_receipts
GROUP BY ALL
