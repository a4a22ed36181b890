-- The last version of each user who still exists.
SELECT * FROM user_accounts
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, change_id DESC) = 1 AND NOT deleted
