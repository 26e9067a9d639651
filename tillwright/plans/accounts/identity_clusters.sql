WITH RECURSIVE uses AS (
    SELECT DISTINCT device_id, user_id FROM device_logins WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id FROM uses a JOIN uses b USING (device_id)
), reach(origin_id, user_id) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING min(other_id) = user_id
    UNION
    SELECT origin_id, other_id FROM reach JOIN links USING (user_id) WHERE other_id > origin_id
), members AS (
    SELECT user_id, min(origin_id) AS cluster_id FROM reach GROUP BY user_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT user_id) AS n_users, count(DISTINCT device_id) AS n_devices
    FROM members JOIN uses USING (user_id)
    GROUP BY cluster_id
)
SELECT user_id, cluster_id, n_users, n_devices FROM members JOIN sizes USING (cluster_id)
