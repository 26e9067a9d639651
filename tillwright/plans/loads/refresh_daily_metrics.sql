SELECT ts::DATE AS event_date, event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       sum(amount)::DOUBLE AS total_amount
FROM (SELECT DISTINCT * FROM activity_log WHERE ts IS NOT NULL)
GROUP BY ALL
