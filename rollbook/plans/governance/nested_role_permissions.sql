WITH RECURSIVE inherits (principal_name, holder) AS (
    SELECT holder, holder FROM standing_entries
    UNION
    SELECT m.principal_name, i.holder
    FROM standing_memberships m
    JOIN inherits i ON i.principal_name = m.holder
),
verdicts AS (
    SELECT principal_name, object_id, bool_or(verdict = 'deny') AS denied
    FROM inherits
    JOIN standing_entries USING (holder)
    JOIN readable_scopes USING (scope_id)
    GROUP BY ALL
)
SELECT
    principal_name,
    count(*) FILTER (NOT denied) AS readable_objects,
    count(*) FILTER (denied) AS denied_objects
FROM verdicts
GROUP BY principal_name
