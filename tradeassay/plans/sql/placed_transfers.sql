SELECT DISTINCT * FROM transfers WHERE entity_id IS NOT NULL AND made_at IS NOT NULL
