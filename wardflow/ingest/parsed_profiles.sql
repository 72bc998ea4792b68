-- The six fields of every result in every successful response.
-- A member is picked from the list of all members, so that the last of repeated keys wins.
WITH documents AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM profile_payloads
    WHERE http_status = 200
), result_lists AS (
    SELECT *, list_where(doc -> '$.*', [k = 'results' FOR k IN json_keys(doc)])[-1] -> '$[*]' AS items
    FROM documents
), results AS (
    SELECT response_id, fetched_at, unnest(range(len(items)))::INT AS position, unnest(items) AS item
    FROM result_lists
), parts AS (
    SELECT *,
           list_where(item -> '$.*', [k = 'name' FOR k IN json_keys(item)])[-1] AS name,
           list_where(item -> '$.*', [k = 'location' FOR k IN json_keys(item)])[-1] AS place,
           list_where(item -> '$.*', [k = 'login' FOR k IN json_keys(item)])[-1] AS login
    FROM results
)
SELECT response_id, fetched_at, position,
       list_where(name -> '$.*', [k = 'first' FOR k IN json_keys(name)])[-1] ->> '$' AS firstname,
       list_where(name -> '$.*', [k = 'last' FOR k IN json_keys(name)])[-1] ->> '$' AS lastname,
       list_where(place -> '$.*', [k = 'country' FOR k IN json_keys(place)])[-1] ->> '$' AS country,
       list_where(login -> '$.*', [k = 'username' FOR k IN json_keys(login)])[-1] ->> '$' AS username,
       list_where(login -> '$.*', [k = 'password' FOR k IN json_keys(login)])[-1] ->> '$' AS password,
       list_where(item -> '$.*', [k = 'email' FOR k IN json_keys(item)])[-1] ->> '$' AS email,
       (firstname || lastname || country || username || password || email) IS NOT NULL AS complete
FROM parts
