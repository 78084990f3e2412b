SELECT table_name, figure, column_name AS subject, figure_value FROM cleaning_figures
UNION ALL
SELECT gold_table, figure, matched_table, figure_value
FROM join_audit UNPIVOT (figure_value FOR figure IN (rows_before, rows_after, unmatched_rows))
