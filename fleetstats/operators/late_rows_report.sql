-- Rows filed in a member dated after the row's own day.
WITH m AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           (serial_number IS NOT NULL AND serial_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')) AS is_drive,
           CASE WHEN (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) = 1 THEN 1 ELSE 0 END AS failed
    FROM drive_days
),
l AS (SELECT path, member, serial_number, day AS date, CAST(try_strptime(regexp_extract(member, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2), '%Y-%m-%d') AS DATE) AS member_date FROM m)
SELECT path, member, serial_number, date, member_date,
       CAST(date_diff('day', date, member_date) AS INTEGER) AS days_late
FROM l
WHERE date < member_date
