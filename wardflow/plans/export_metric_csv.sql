-- The lines of the daily laboratory tests as standard CSV, cut at every line feed.
WITH records AS (
    SELECT concat(
        facility_id, ',', day, ',', test_code, ',',
        if(test_name = '' OR regexp_matches(test_name, '[,"\r\n]'),
           '"' || replace(test_name, '"', '""') || '"', test_name),
        ',', test_count
    ) AS record
    FROM daily_lab_tests
)
SELECT line_text, count(*) AS copies
FROM (SELECT unnest(string_split(record, chr(10))) AS line_text FROM records)
GROUP BY ALL
