WITH lines AS (
    SELECT file_id, source_name, unnest(records) AS record, generate_subscripts(records, 1) AS no
    FROM (SELECT *, regexp_extract_all(file_text, '("[^"]*"|[^"\r\n])+') AS records FROM csv_drops)
), split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM lines
)
SELECT
    file_id,
    source_name,
    no > 1 AS is_record,
    first(fields) OVER (PARTITION BY file_id ORDER BY no) AS header,
    len(fields) > len(header) AS is_overlong,
    list_transform(fields, lambda field: if(
        list_contains([
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ], field),
        NULL,
        field
    )) AS cells
FROM split
