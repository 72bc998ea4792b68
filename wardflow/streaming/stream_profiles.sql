-- Each response's complete first profile, with the half hour in which it was fetched.
SELECT response_id, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS poll_slot,
       firstname, lastname, country, username, password, email
FROM parsed_profiles
WHERE position = 0 AND complete
