FROM master_table_checks UNION ALL FROM order_table_checks UNION ALL FROM star_schema_checks
