-- uses: reply_documents
SELECT reply_id, repo,
       CASE WHEN document IS NULL THEN 'error' WHEN is_bare THEN 'bare' ELSE 'fenced' END
           AS reply_form,
       CASE WHEN json_type(document, '$.summary') = 'VARCHAR' THEN document ->> '$.summary'
            WHEN size = 0 THEN 'No proposals generated.' WHEN size > 0 THEN '' END AS summary,
       size AS proposal_count
FROM (SELECT *, len(json_extract(document, '$.proposals[*]')) AS size FROM reply_documents)
