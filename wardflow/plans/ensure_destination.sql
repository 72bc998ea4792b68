-- The columns of the visit-count destination, each filled in every loaded row.
SELECT *, (SELECT count(*) FROM visit_history) AS filled_rows
FROM (
    VALUES ('facility_id', 1, 'bigint', true),
           ('day', 2, 'timestamp_ntz', true),
           ('visit_count', 3, 'int', true),
           ('date_time', 4, 'timestamp_ntz', false)
) declared (column_name, position, data_type, required)
