-- Least squares by Gram-Schmidt: each feature in turn is projected out of the later ones and the
-- target. A feature of which nothing is left depends on the earlier ones and is passed over.
WITH raw AS (
    SELECT transaction_id AS id, commodity, market_spot_price AS a, ln(1 + volume_mt) AS b,
        if(payment_method = 'Letter_of_Credit', 1, 0) AS c,
        if(payment_method = 'Open_Account', 1, 0) AS d, unit_price_usd AS y
    FROM ledger
    WHERE commodity IS NOT NULL AND market_spot_price + unit_price_usd IS NOT NULL AND volume_mt > -1
), centred AS (
    SELECT id, commodity, a - favg(a) OVER w AS a, b - favg(b) OVER w AS b, c - avg(c) OVER w AS c,
        d - avg(d) OVER w AS d, y - favg(y) OVER w AS y
    FROM raw WINDOW w AS (PARTITION BY commodity)
), without_a AS (
    SELECT id, commodity, if(sum(a * a) OVER w > 1e-14, a / sum(a * a) OVER w, 0) AS unit,
        b - unit * sum(a * b) OVER w AS b, c - unit * sum(a * c) OVER w AS c,
        d - unit * sum(a * d) OVER w AS d, y - unit * sum(a * y) OVER w AS y
    FROM centred WINDOW w AS (PARTITION BY commodity)
), without_b AS (
    SELECT id, commodity, if(sum(b * b) OVER w > 1e-14, b / sum(b * b) OVER w, 0) AS unit_b,
        c - unit_b * sum(b * c) OVER w AS c, d - unit_b * sum(b * d) OVER w AS d,
        y - unit_b * sum(b * y) OVER w AS y
    FROM without_a WINDOW w AS (PARTITION BY commodity)
), without_c AS (
    SELECT id, commodity, if(sum(c * c) OVER w > 1e-14, c / sum(c * c) OVER w, 0) AS unit_c,
        d - unit_c * sum(c * d) OVER w AS d, y - unit_c * sum(c * y) OVER w AS y
    FROM without_b WINDOW w AS (PARTITION BY commodity)
), residuals AS (
    SELECT id, y - if(sum(d * d) OVER w > 1e-14, d * sum(d * y) OVER w / sum(d * d) OVER w, 0) AS r
    FROM without_c WINDOW w AS (PARTITION BY commodity)
), scaled AS (
    SELECT id, r, stddev_pop(r) OVER w AS sigma, avg(abs(unit_price_usd)) OVER w AS level
    FROM residuals JOIN ledger ON id = transaction_id WINDOW w AS (PARTITION BY commodity)
)
SELECT transaction_id, commodity, unit_price_usd - r AS predicted_price, r AS price_residual,
    if(sigma > 0 AND sigma >= 1e-6 * level, r / sigma, 0 * r) AS price_zscore,
    if(abs(price_zscore) > 2.5, 1, 0) AS price_anomaly
FROM ledger LEFT JOIN scaled ON id = transaction_id
