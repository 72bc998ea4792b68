-- Every profile of every response, without its password.
SELECT response_id, position, firstname, lastname, country, username, email, complete
FROM parsed_profiles
