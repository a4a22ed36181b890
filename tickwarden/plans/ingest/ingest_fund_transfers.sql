WITH normal AS (
    SELECT DISTINCT transfer_id, event_time, kind, user_id, network, nullif(lower(tx_hash), '') AS tx_hash,
           nullif(lower(from_address), '') AS from_address, nullif(lower(to_address), '') AS to_address,
           asset, amount, usd_value
    FROM fund_transfers
    WHERE isfinite(amount) AND amount > 0
)
SELECT *, 1::BIGINT AS reports FROM normal WHERE kind IN ('deposit', 'withdrawal') AND user_id IS NOT NULL
UNION ALL
SELECT *, count(*) OVER transfer
FROM normal
WHERE kind = 'onchain' AND tx_hash IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
WINDOW transfer AS (PARTITION BY network, tx_hash, from_address, to_address, asset, amount)
QUALIFY transfer_id = min(transfer_id) OVER transfer
