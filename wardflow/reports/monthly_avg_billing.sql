-- A month's billing over its own length, rounded in whole cents to stay exact, against the month before.
WITH totals AS (
    SELECT facility_id, date_trunc('month', day)::DATE AS month_start, payment_mode,
           sum(amount)::DECIMAL(28, 2) AS total_bill
    FROM named_receipts
    GROUP BY ALL
), averages AS (
    SELECT *, (total_bill * 100)::HUGEINT AS cents, day(last_day(month_start)) AS days,
           (sign(cents) * ((abs(cents) + 50 * days) // (100 * days)))::DECIMAL(28, 0) AS avg_bill
    FROM totals
)
SELECT this.* EXCLUDE (cents, days), (this.avg_bill - previous.avg_bill)::DECIMAL(29, 0) AS avg_change
FROM averages this
LEFT JOIN averages previous
    ON previous.facility_id = this.facility_id
   AND previous.payment_mode IS NOT DISTINCT FROM this.payment_mode
   AND last_day(previous.month_start) + 1 = this.month_start
