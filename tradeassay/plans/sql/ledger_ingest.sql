-- uses: stream_ledger_upsert
SELECT * EXCLUDE (source_line_id, version_count) FROM stream_ledger_upsert
