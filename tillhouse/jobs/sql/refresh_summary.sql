SELECT table_name, layer, row_count, checks_failed
FROM layer_row_counts
JOIN check_summary USING (table_name)
