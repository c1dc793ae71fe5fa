SELECT DISTINCT transfer_id, entity_id, made_at, amount,
    coalesce(amount BETWEEN 8500 AND 9990, false) AS near_threshold,
    coalesce(amount % 100 = 0, false) AS round_amount,
    near_threshold AND round_amount AS smurfing_flag
FROM transfers
