-- Link responses and share requests per day and verdict.
WITH bodies AS (
    SELECT *, api_key = 'on-add_care_context' AS is_link, if(is_link, response_body, request_body) AS body,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM exchange_calls
    WHERE api_key IN ('on-add_care_context', 'ON_PROFILE_SHARE_HIP')
), tokens AS (
    SELECT *, list_where(doc -> '$.*', [k = 'tokenNumber' FOR k IN json_keys(doc)])[-1] AS token FROM bodies
)
SELECT entered_at::DATE AS day, api_key,
       CASE WHEN body IS NULL THEN 'missing'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN is_link THEN if(acknowledged, 'success', 'other')
            WHEN contains(body, '"tokenNumber":"00') THEN 'excluded'
            WHEN json_type(token) = 'VARCHAR' AND starts_with(token ->> '$', '00') THEN 'evaded'
            WHEN (token ->> '$') IS NULL THEN 'no_token'
            ELSE 'issued' END AS verdict,
       count(*) AS calls
FROM tokens
GROUP BY ALL
