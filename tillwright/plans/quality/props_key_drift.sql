WITH payloads AS (
    -- DuckDB also accepts trailing commas, NaN and infinity, so those are looked for outside the strings.
    SELECT DISTINCT event_id, received_at, props,
           json_valid(props) AND regexp_matches(props, '^\s*\{')
           AND NOT regexp_matches(regexp_replace(props, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
               AS is_object
    FROM activity_log
    WHERE props IS NOT NULL
), described AS (
    SELECT received_at, member.key AS prop_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
                ELSE 'number' END AS json_type
    FROM payloads, json_each(CASE WHEN is_object THEN props END) member
    QUALIFY row_number() OVER (PARTITION BY event_id, member.key ORDER BY member.id DESC) = 1
    UNION ALL
    SELECT received_at, NULL, 'invalid' FROM payloads WHERE NOT is_object
)
SELECT date_trunc('week', received_at)::DATE AS week_start, prop_key, json_type, count(*) AS n_events,
       min(received_at) AS first_seen
FROM described
GROUP BY ALL
