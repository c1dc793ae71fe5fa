-- uses: score_ledger
SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity, volume_mt, market_spot_price,
    unit_price_usd, total_value_usd, payment_method, suspicion_index AS usi_score,
    if(suspicious_label = 'Suspicious', 1, 0) AS suspicious_flag, ofac_flag AS ofac_sanction_flag,
    smurf_anomaly AS smurfing_flag, price_anomaly AS price_dev_flag, velocity_anomaly AS velocity_flag,
    statistical_outlier AS statistical_outlier_flag, benford_anomaly AS benford_flag
FROM score_ledger
