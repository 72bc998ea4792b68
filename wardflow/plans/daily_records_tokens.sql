-- Linked records beside issued tokens, for the facility codes and days that have both.
WITH days AS (
    SELECT facility_id, entered_at::DATE AS day,
           count(*) FILTER (is_record) AS record_count, count(*) FILTER (is_token) AS token_count
    FROM exchange_calls
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY day) AS source_row_count
FROM days
WHERE record_count > 0 AND token_count > 0
