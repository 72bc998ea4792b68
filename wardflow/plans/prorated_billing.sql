-- A day's billing over the length of the next day's month, rounded in whole cents to stay exact.
WITH totals AS (
    SELECT *, (total_bill * 100)::HUGEINT AS cents, day(last_day(day + 1)) AS days
    FROM daily_billing
)
SELECT facility_id, day, payment_mode,
       (sign(cents) * ((abs(cents) + 50 * days) // (100 * days)))::DECIMAL(28, 0) AS avg_bill,
       year(day)::INT AS year, month(day)::INT AS month,
       count(*) OVER (PARTITION BY day) AS source_row_count
FROM totals
