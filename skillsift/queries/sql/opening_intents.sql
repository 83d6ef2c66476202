-- Each session's first request.
-- uses: worded_intents
SELECT * FROM worded_intents
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn_index) = 1
