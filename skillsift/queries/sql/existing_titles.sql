SELECT repo, title, count(DISTINCT item_id) FILTER (kind = 'issue') AS issue_count,
       count(DISTINCT item_id) FILTER (kind = 'pr') AS pr_count, min(created_at) AS first_created_at
FROM tracker_items
WHERE item_state = 'open' AND (kind = 'pr' OR kind = 'issue'
    AND list_contains(label_names, 'advisor'))
GROUP BY ALL
