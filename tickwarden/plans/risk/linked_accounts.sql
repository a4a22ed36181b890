WITH RECURSIVE uses AS (
    SELECT user_id, ['login', client_ip] AS identifier
    FROM frontend_actions
    WHERE event_type = 'login' AND user_id IS NOT NULL AND client_ip != ''
    UNION
    SELECT user_id, ['withdrawal', network, lower(to_address)]
    FROM fund_transfers
    WHERE kind = 'withdrawal' AND user_id IS NOT NULL AND to_address != ''
), shared AS MATERIALIZED (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY identifier) BETWEEN 2 AND 20
), reach AS (
    SELECT user_id, user_id AS other FROM shared
    UNION
    SELECT r.user_id, b.user_id FROM reach r JOIN shared a ON a.user_id = r.other JOIN shared b USING (identifier)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM shared s WHERE s.user_id = r.user_id) AS shared_identifiers
FROM reach r
GROUP BY user_id
