-- uses: current_flows
WITH sides AS (
    SELECT flow_code, reporter_code, partner_code, cmd_code, ref_period,
        count(*) AS records, sum(value_usd) AS value
    FROM current_flows
    WHERE reporter_code || partner_code || cmd_code || ref_period IS NOT NULL
    GROUP BY ALL
), sent AS (
    SELECT *, reporter_code AS exporter_code, partner_code AS importer_code
    FROM sides WHERE flow_code = 'X'
), received AS (
    SELECT *, partner_code AS exporter_code, reporter_code AS importer_code
    FROM sides WHERE flow_code = 'M'
)
SELECT exporter_code, importer_code, cmd_code, ref_period,
    coalesce(sent.records, 0) AS export_count, coalesce(received.records, 0) AS import_count,
    coalesce(sent.value, 0) AS export_value_usd, coalesce(received.value, 0) AS import_value_usd,
    export_value_usd - import_value_usd AS value_gap_usd,
    (export_count - import_count) / sqrt(export_count + import_count) AS count_z
FROM sent FULL JOIN received USING (exporter_code, importer_code, cmd_code, ref_period)
