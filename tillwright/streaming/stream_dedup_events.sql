SELECT DISTINCT event_id, ts, received_at, user_id, event_type, amount FROM activity_log
