-- Each profile line with its six fields, or the reason for rejecting it.
WITH judged AS (
    SELECT line_id, string_split(line_text, ',') AS fields,
           CASE WHEN len(fields) IS DISTINCT FROM 6 THEN 'shape'
                WHEN list_contains(fields, '\N') THEN 'null_field' END AS reject_reason,
           if(reject_reason IS NULL, fields, NULL) AS kept
    FROM staged_lines
    WHERE layout = 'profiles'
)
SELECT line_id, kept[1] AS firstname, kept[2] AS lastname, kept[3] AS country, kept[4] AS username,
       kept[5] AS password, kept[6] AS email, reject_reason
FROM judged
