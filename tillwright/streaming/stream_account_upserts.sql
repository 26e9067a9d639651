WITH deciding AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT tier, country, count(*) AS n_accounts
FROM (
    SELECT tier, country FROM deciding WHERE op <> 'D'
    UNION ALL
    SELECT tier, country FROM accounts ANTI JOIN deciding USING (user_id)
)
GROUP BY tier, country
