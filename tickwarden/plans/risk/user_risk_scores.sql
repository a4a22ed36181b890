WITH shares AS (
    SELECT user_id,
           coalesce(sum(orders_canceled) / nullif(sum(orders_placed + orders_canceled), 0), 0) AS cancel_share,
           coalesce(sum(withdrawn_usd) / nullif(sum(withdrawn_usd + deposited_usd), 0), 0) AS outflow_share
    FROM $daily_user_risk_profile
    GROUP BY ALL
)
SELECT shares.*, coalesce(m.n, 0) AS self_matches, coalesce(w.n, 0) AS new_ip_withdrawals,
       100 * (1 - exp(-(0.5 * cancel_share + 0.4 * outflow_share + 0.25 * self_matches + new_ip_withdrawals)))
           AS risk_score
FROM shares
LEFT JOIN (SELECT user_id, count(*) AS n FROM $self_matched_trades GROUP BY ALL) m USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM $new_ip_withdrawal_alerts GROUP BY ALL) w USING (user_id)
