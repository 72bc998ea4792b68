-- Each receipt's latest version against the latest of those that arrived on the day they were paid.
WITH source AS (
    SELECT * FROM ranked_receipts WHERE age = 1 AND is_valid = 1
), loaded AS (
    SELECT *
    FROM ranked_receipts
    WHERE arrived_at::DATE <= paid_at::DATE
    QUALIFY age = min(age) OVER (PARTITION BY receipt_no) AND is_valid = 1
), compared AS (
    SELECT receipt_no, s.amount AS source_amount, l.amount AS loaded_amount,
           concat_ws(
               ',',
               if(s.patient_id IS DISTINCT FROM l.patient_id, 'patient_id', NULL),
               if(s.facility_id IS DISTINCT FROM l.facility_id, 'facility_id', NULL),
               if(s.paid_at IS DISTINCT FROM l.paid_at, 'paid_at', NULL),
               if(s.amount IS DISTINCT FROM l.amount, 'amount', NULL),
               if(s.mode_id IS DISTINCT FROM l.mode_id, 'mode_id', NULL),
               if(s.payment_status IS DISTINCT FROM l.payment_status, 'payment_status', NULL)
           ) AS changes,
           CASE WHEN l.age IS NULL THEN 'missing'
                WHEN s.age IS NULL THEN 'extra'
                WHEN changes <> '' THEN 'changed' END AS difference
    FROM source s
    FULL JOIN loaded l USING (receipt_no)
)
SELECT receipt_no, difference, if(difference = 'changed', changes, NULL) AS changed_columns,
       source_amount, loaded_amount
FROM compared
WHERE difference IS NOT NULL
