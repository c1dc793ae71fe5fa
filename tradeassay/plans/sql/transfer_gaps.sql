-- uses: placed_transfers
SELECT transfer_id, entity_id, made_at, lag(transfer_id) OVER w AS previous_transfer_id,
    (epoch_us(made_at) - epoch_us(lag(made_at) OVER w)) / 3600e6 AS time_diff_hours
FROM placed_transfers
WINDOW w AS (PARTITION BY entity_id ORDER BY made_at, transfer_id)
