-- Distinct calls that linked a record or issued a token, per facility code and hour.
SELECT facility_id, date_trunc('hour', entered_at) AS hour_start,
       count(DISTINCT log_id) FILTER (is_record) AS record_count,
       count(DISTINCT log_id) FILTER (is_token) AS token_count
FROM exchange_calls
WHERE is_record OR is_token
GROUP BY ALL
