-- uses: jurisdiction_screen
SELECT transaction_id,
    coalesce((volume - avg(volume) OVER ()) / nullif(stddev_pop(volume) OVER (), 0), 0) AS volume_z,
    coalesce((spot - avg(spot) OVER ()) / nullif(stddev_pop(spot) OVER (), 0), 0) AS spot_z,
    coalesce((risk - avg(risk) OVER ()) / nullif(stddev_pop(risk) OVER (), 0), 0) AS risk_z
FROM (
    SELECT transaction_id, volume_mt AS volume, market_spot_price AS spot, 10 * jurisdiction_risk AS risk
    FROM ledger JOIN jurisdiction_screen USING (transaction_id)
    WHERE volume_mt + market_spot_price + unit_price_usd IS NOT NULL
)
