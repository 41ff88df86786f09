SELECT
    changed_at::DATE AS change_day,
    term,
    count(*) FILTER (change_kind = 'insert') AS inserts,
    count(*) FILTER (change_kind = 'delete') AS deletes,
    inserts - deletes AS net_change
FROM counted_changes
GROUP BY change_day, term
