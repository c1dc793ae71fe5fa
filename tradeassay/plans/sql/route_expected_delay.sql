SELECT origin, destination, incoterm, coalesce(days, 45) AS base_delay_days,
    CASE upper(incoterm) WHEN 'CIF' THEN 5 WHEN 'CFR' THEN 3 WHEN 'DAP' THEN 10 WHEN 'EXW' THEN 15
        WHEN 'DDP' THEN 12 ELSE 0 END AS incoterm_modifier,
    base_delay_days + incoterm_modifier AS expected_delay_days,
    expected_delay_days - 10 AS normal_min, expected_delay_days + 15 AS normal_max
FROM (SELECT DISTINCT origin, destination, incoterm FROM shipments)
LEFT JOIN (
    VALUES ('CHL', 'CHN', 45), ('PER', 'CHN', 50), ('AUS', 'CHN', 35), ('CHL', 'USA', 30),
        ('PER', 'USA', 35), ('ZAF', 'CHN', 55), ('RUS', 'CHN', 40), ('CHL', 'DEU', 55),
        ('AUS', 'JPN', 25), ('CAN', 'USA', 15), ('CHL', 'IND', 50)
) AS routes (origin, destination, days) USING (origin, destination)
