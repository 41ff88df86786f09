SELECT principal_name, object_id, can_read FROM direct_verdicts
