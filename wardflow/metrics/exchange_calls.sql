-- The exchange log with whether a call linked a record or issued a token.
-- A member is picked from the list of all members, so that the last of repeated keys wins.
WITH responses AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS response
    FROM exchange_log
), acknowledgements AS (
    SELECT *, list_where(response -> '$.*', [k = 'acknowledgement' FOR k IN json_keys(response)])[-1] AS ack
    FROM responses
)
SELECT * EXCLUDE (response, ack),
       (list_where(ack -> '$.*', [k = 'status' FOR k IN json_keys(ack)])[-1] ->> '$') = 'SUCCESS' AS acknowledged,
       status = '1' AND facility_id IS NOT NULL AND entered_at IS NOT NULL AS done,
       coalesce(done AND api_key = 'on-add_care_context' AND is_valid = 1 AND acknowledged, false) AS is_record,
       coalesce(
           done AND api_key = 'ON_PROFILE_SHARE_HIP' AND NOT contains(request_body, '"tokenNumber":"00'), false
       ) AS is_token
FROM acknowledgements
