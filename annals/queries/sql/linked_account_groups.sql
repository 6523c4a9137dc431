WITH RECURSIVE edges(a, b) AS (
    SELECT user_id, other_user_id FROM account_links
    UNION
    SELECT other_user_id, user_id FROM account_links
),
reached(user_id, other) AS (
    SELECT a, a FROM (SELECT a FROM edges UNION SELECT user_id FROM user_history)
    WHERE a IS NOT NULL
    UNION
    SELECT user_id, b FROM reached JOIN edges ON other = a WHERE b IS NOT NULL
)
SELECT r.user_id, min(other) AS durable_id, count(DISTINCT other) AS group_accounts,
       min(eff_dt) AS first_eff_dt
FROM reached r LEFT JOIN user_history h ON h.user_id = other
GROUP BY r.user_id
