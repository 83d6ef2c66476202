-- Each reply with its repository and its JSON object, which is null if it has none.
WITH texts AS (
    SELECT *, regexp_replace(reply_text,
           '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text,
           json_valid(text) AS is_bare,
           if(is_bare, text, regexp_extract(text, '(?s)```(?:json)?\s*\n(.*?)\n```', 1))
               AS json_text
    FROM model_replies
)
SELECT reply_id, auto_mode, replied_at, is_bare,
       coalesce(nullif(regexp_extract(repo_url, '[:/]([^/]+/[^/]+?)(?:\.git)?$', 1), ''), repo_url)
           AS repo,
       CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text::JSON::VARIANT::JSON END
           AS document
FROM texts
