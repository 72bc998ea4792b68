-- Valid rows per table and whole days between their event and their arrival, with the running share.
WITH facts (source_table, is_valid, happened_at, arrived_at) AS (
    SELECT 'visits', is_valid, entered_at, arrived_at FROM visits
    UNION ALL
    SELECT 'prescriptions', is_valid, entered_at, arrived_at FROM prescriptions
    UNION ALL
    SELECT 'stays', is_valid, coalesce(discharged_at, admitted_at), arrived_at FROM stays
    UNION ALL
    SELECT 'payments', is_valid, paid_at, arrived_at FROM payments
    UNION ALL
    SELECT 'lab_orders', is_valid, entered_at, arrived_at FROM lab_orders
), delays AS (
    SELECT source_table, greatest(arrived_at::DATE - happened_at::DATE, 0)::INT AS days_late,
           cume_dist() OVER (PARTITION BY source_table ORDER BY days_late) AS share_arrived
    FROM facts
    WHERE is_valid = 1 AND happened_at IS NOT NULL
)
SELECT source_table, days_late, count(*) AS row_count, share_arrived
FROM delays
GROUP BY ALL
