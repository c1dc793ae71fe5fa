-- uses: score_ledger, rule_baseline_labels
SELECT count(*) FILTER (by_rules) AS baseline_flagged, count(*) FILTER (by_model) AS model_flagged,
    count(*) FILTER (by_rules AND by_model) AS flagged_by_both,
    count(*) FILTER (by_rules AND NOT by_model) AS only_baseline,
    count(*) FILTER (by_model AND NOT by_rules) AS only_model,
    100 * flagged_by_both / nullif(baseline_flagged, 0) AS baseline_recall_pct
FROM (
    SELECT rules.suspicious_label = 'Suspicious' AS by_rules,
        model.suspicious_label = 'Suspicious' AS by_model
    FROM rule_baseline_labels AS rules JOIN score_ledger AS model USING (transaction_id)
)
