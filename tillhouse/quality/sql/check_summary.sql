SELECT
    coalesce(table_name, 'all') AS table_name,
    count(*) AS checks_run,
    count(*) FILTER (status = 'PASS') AS checks_passed,
    count(*) FILTER (status = 'FAIL') AS checks_failed,
    coalesce(string_agg(check_no, ', ' ORDER BY check_no) FILTER (status = 'FAIL'), '')
        AS failed_check_nos
FROM all_checks
GROUP BY ROLLUP (table_name)
