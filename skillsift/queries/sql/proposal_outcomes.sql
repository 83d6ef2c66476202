SELECT
    coalesce(list_filter(
        ['new_skill', 'improvement', 'split', 'merge', 'deprecate'],
        lambda name: list_contains(label_names, name)
    )[1], 'unknown') AS proposal_type,
    coalesce(list_filter(
        ['high', 'medium', 'low'], lambda name: list_contains(label_names, name)
    )[1], 'unknown') AS priority,
    count(*) AS item_count, count(*) FILTER (item_state = 'open') AS open_count,
    count(*) FILTER (item_state = 'closed' AND close_reason = 'accepted') AS accepted_count,
    count(*) FILTER (item_state = 'closed' AND close_reason = 'declined') AS declined_count,
    median((epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9) FILTER (item_state = 'closed')
        AS median_hours_to_close
FROM (SELECT DISTINCT * FROM tracker_items) WHERE list_contains(label_names, 'advisor') GROUP BY ALL
