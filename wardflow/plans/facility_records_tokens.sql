-- The daily record and token counts of the facility codes that are numbers.
SELECT facility_id AS source_code, day, trim(facility_id, ' ')::DECIMAL(20, 0) AS facility_id,
       record_count::DECIMAL(20, 0) AS record_count, token_count::DECIMAL(20, 0) AS token_count
FROM daily_records_tokens counts
WHERE regexp_full_match(counts.facility_id, ' *[0-9]{1,20} *')
