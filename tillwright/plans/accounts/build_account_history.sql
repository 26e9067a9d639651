WITH states AS (
    SELECT user_id, NULL::TIMESTAMP AS changed_at, true AS has_account, tier, country FROM accounts
    UNION ALL
    SELECT user_id, changed_at, op <> 'D', tier, country FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    WINDOW in_order AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY has_account IS DISTINCT FROM lag(has_account) OVER in_order
        OR tier IS DISTINCT FROM lag(tier) OVER in_order
        OR country IS DISTINCT FROM lag(country) OVER in_order
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS version,
       tier, country, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE has_account
