-- uses: apply_proposals, existing_titles
WITH created AS (
    SELECT *, list_sort(list_distinct(regexp_extract_all(lower(issue_title[11:]), '[\pL\pN]+')))
        AS words
    FROM apply_proposals WHERE status = 'created'
), existing AS (
    SELECT *, if(title ^@ '[Advisor] ', title[11:], title) AS bare,
           list_sort(list_distinct(regexp_extract_all(lower(bare), '[\pL\pN]+'))) AS words
    FROM existing_titles
)
SELECT reply_id, proposal_no, repo, issue_title, title AS existing_title,
       len(list_intersect(c.words, e.words)) / list_unique(c.words || e.words) AS similarity
FROM created c JOIN existing e USING (repo)
WHERE len(c.words) > 0 AND similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY reply_id, proposal_no ORDER BY similarity DESC, title) = 1
