-- The first profile of each response, if it has all six fields.
SELECT response_id, firstname, lastname, country, username, password, email
FROM parsed_profiles
WHERE position = 0 AND complete
