-- Per user name, the details of its last complete first profile.
SELECT username, firstname, lastname, country, email,
       min(fetched_at) OVER person AS first_seen, fetched_at AS last_seen, count(*) OVER person AS responses
FROM parsed_profiles
WHERE position = 0 AND complete
WINDOW person AS (PARTITION BY username)
QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, response_id DESC) = 1
