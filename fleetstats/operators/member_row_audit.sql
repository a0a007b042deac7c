-- Per data member: header width and the rows, drive rows and failed rows read from it.
WITH m AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           (serial_number IS NOT NULL AND serial_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')) AS is_drive,
           CASE WHEN (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) = 1 THEN 1 ELSE 0 END AS failed
    FROM drive_days
),
d AS (SELECT path, member, header FROM archive_members WHERE suffix(member, '.csv') AND NOT contains(regexp_extract(member, '^(.*)/[^/]*$', 1), '__MACOSX')),
c AS (
    SELECT path, member, COUNT(*) AS rows,
           COUNT(CASE WHEN is_drive THEN 1 END) AS drive_rows,
           COUNT(CASE WHEN failed = 1 THEN 1 END) AS failed_rows
    FROM m GROUP BY 1, 2
)
SELECT d.path, d.member,
       CAST(len(string_split(d.header, ',')) AS INTEGER) AS header_columns,
       coalesce(c.rows, 0) AS rows,
       coalesce(c.drive_rows, 0) AS drive_rows,
       coalesce(c.failed_rows, 0) AS failed_rows
FROM d LEFT JOIN c ON c.path = d.path AND c.member = d.member
