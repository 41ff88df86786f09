SELECT
    write_id,
    event_id,
    payload,
    strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f') AS valid_from,
    strftime(coalesce(closed_at, '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to,
    closed_at IS NULL AS is_current
FROM effective_writes
WHERE change_kind <> 'delete'
