-- uses: placed_transfers
WITH gaps AS (
    SELECT *, if(made_at <= lag(made_at) OVER w + INTERVAL 24 HOURS, 0, 1) AS starts_chain
    FROM placed_transfers WHERE amount > 0 AND amount < 10000
    WINDOW w AS (PARTITION BY entity_id ORDER BY made_at, transfer_id)
), chained AS (
    SELECT *, sum(starts_chain) OVER (PARTITION BY entity_id ORDER BY made_at, transfer_id) AS chain
    FROM gaps
)
SELECT any_value(transfer_id) FILTER (starts_chain = 1) AS first_transfer_id, entity_id,
    min(made_at) AS started_at, max(made_at) AS ended_at, count(*) AS transfer_count,
    round(sum(amount), 2) AS total_amount
FROM chained
GROUP BY entity_id, chain
HAVING total_amount >= 10000
