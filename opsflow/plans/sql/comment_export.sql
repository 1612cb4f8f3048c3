-- uses: comment_export_with_totals
SELECT * EXCLUDE (running_total) FROM comment_export_with_totals
