-- uses: placed_transfers
SELECT t.transfer_id, t.entity_id, t.made_at, count(other.amount) AS window_count,
    count(other.amount) FILTER (other.made_at < t.made_at OR other.transfer_id <= t.transfer_id)
        AS running_count
FROM placed_transfers AS t
JOIN placed_transfers AS other ON other.entity_id = t.entity_id
    AND other.made_at > t.made_at - INTERVAL 24 HOURS AND other.made_at <= t.made_at
GROUP BY t.transfer_id, t.entity_id, t.made_at
