SELECT midnight::DATE AS snapshot_day, tipo, count(*) AS live_events
FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) days (midnight)
JOIN effective_writes ON changed_at <= midnight AND midnight < coalesce(closed_at, 'infinity')
WHERE change_kind <> 'delete'
GROUP BY ALL
