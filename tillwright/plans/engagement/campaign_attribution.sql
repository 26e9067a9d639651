WITH tagged AS (
    SELECT DISTINCT *, lower(substr(list_filter(
               string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&'),
               lambda piece: starts_with(piece, 'utm_campaign='))[1], 14)) AS campaign
    FROM activity_log
), credited AS (
    SELECT p.user_id, p.amount, t.campaign
    FROM (SELECT * FROM tagged WHERE event_type = 'purchase') p
    LEFT JOIN (SELECT * FROM tagged WHERE campaign <> '') t
        ON t.user_id = p.user_id AND t.ts BETWEEN p.ts - INTERVAL 7 DAYS AND p.ts
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts DESC, t.event_id DESC) = 1
)
SELECT campaign, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM credited
GROUP BY campaign
