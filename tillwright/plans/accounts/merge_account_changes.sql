WITH deciding AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT user_id, tier, country, email, change_id AS last_change_id, changed_at AS updated_at
FROM deciding
WHERE op <> 'D'
UNION ALL
SELECT user_id, tier, country, email, NULL, NULL FROM accounts ANTI JOIN deciding USING (user_id)
