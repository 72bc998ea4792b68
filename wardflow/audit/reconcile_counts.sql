-- Per table, facility and day: the rows never cancelled, and the rows that had arrived by midnight.
WITH facts (source_table, number, facility_id, is_valid, day, arrived_at) AS (
    SELECT 'visits', visit_no, facility_id, is_valid, entered_at::DATE, arrived_at FROM visits
    UNION ALL
    SELECT 'prescriptions', rx_no, facility_id, is_valid, entered_at::DATE, arrived_at FROM prescriptions
    UNION ALL
    SELECT 'payments', receipt_no, facility_id, is_valid, paid_at::DATE, arrived_at FROM payments
), sides AS (
    SELECT *, count(*) FILTER (is_valid = 0) OVER (PARTITION BY source_table, number) = 0 AS in_source,
           arrived_at::DATE <= day AS in_destination
    FROM facts
)
SELECT source_table, facility_id, day, count(*) FILTER (in_source) AS source_row,
       count(*) FILTER (in_destination) AS destination_row, source_row = destination_row AS matched
FROM sides
WHERE is_valid = 1 AND facility_id IS NOT NULL AND day IS NOT NULL AND (in_source OR in_destination)
GROUP BY source_table, facility_id, day
