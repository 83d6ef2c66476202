-- The qualifying sessions whose path ends in a candidate's name, ignoring ASCII case.
-- uses: project_candidates, qualifying_sessions
SELECT c.project_name, session_id
FROM project_candidates c JOIN qualifying_sessions s
  ON translate(s.project, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     LIKE '%/' || translate(c.project_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
         'abcdefghijklmnopqrstuvwxyz')
