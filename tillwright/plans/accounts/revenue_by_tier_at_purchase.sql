WITH described AS (
    SELECT p.user_id, ts, amount, coalesce(op <> 'D', a.user_id IS NOT NULL) AS has_account,
           CASE WHEN op IS NULL THEN a.tier WHEN op <> 'D' THEN c.tier END AS tier
    FROM (SELECT * FROM activity_log WHERE event_type = 'purchase' AND ts IS NOT NULL) p
    LEFT JOIN accounts a ON a.user_id = p.user_id
    LEFT JOIN account_changes c ON c.user_id = p.user_id AND changed_at <= ts
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT date_trunc('week', ts)::DATE AS week_start, has_account, tier, count(*) AS n_purchases,
       count(DISTINCT user_id) AS n_buyers, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM described
GROUP BY ALL
