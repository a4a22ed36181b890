WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT *, nullif(lower(from_address), '') AS origin, nullif(lower(to_address), '') AS address
    FROM fund_transfers
), arrivals AS (
    SELECT network, address, event_time, true AS direct
    FROM transfers
    WHERE kind = 'withdrawal' AND isfinite(usd_value) AND usd_value >= 10000
    UNION
    SELECT t.network, t.address, t.event_time, false
    FROM arrivals a
    JOIN transfers t ON t.network = a.network AND t.origin = a.address AND t.event_time >= a.event_time
    WHERE kind = 'onchain' AND isfinite(amount) AND amount > 0
), reached AS (
    SELECT network, address, min(event_time) AS first_reached_at, bool_or(direct) AS is_direct
    FROM arrivals
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, count(t.transfer_id) AS deposits_after
FROM reached r
LEFT JOIN transfers t
       ON t.kind = 'deposit' AND t.network = r.network AND t.origin = r.address AND t.event_time >= first_reached_at
GROUP BY ALL
