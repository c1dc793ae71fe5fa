-- uses: feed_lines
SELECT line_id, file_name, coalesce(reason, 'superseded') AS reason, bad_column, csv_line
FROM feed_lines
WHERE feed_lines.reason IS NOT NULL OR age > 1
