-- uses: distinct_entries, tool_calls
SELECT (instant AT TIME ZONE 'UTC')::DATE AS call_date, tool_name, count(*) AS call_count,
       min(instant) AS first_call_at, max(instant) AS last_call_at
FROM distinct_entries JOIN tool_calls USING (machine, file_name, line_no)
WHERE instant IS NOT NULL GROUP BY ALL
