SELECT ts::DATE AS event_date, count(DISTINCT event_id) AS n_events, count(*) - n_events AS n_copies_dropped,
       count(DISTINCT event_id) FILTER (received_at::DATE > ts::DATE) AS n_late,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM activity_log
GROUP BY event_date
