-- Distinct drives and distinct failed drives per calendar year.
WITH m AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           (serial_number IS NOT NULL AND serial_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')) AS is_drive,
           CASE WHEN (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) = 1 THEN 1 ELSE 0 END AS failed
    FROM drive_days
)
SELECT CAST(year(day) AS INTEGER) AS year,
       COUNT(DISTINCT CASE WHEN is_drive THEN serial_number END) AS drives,
       COUNT(DISTINCT CASE WHEN is_drive AND failed = 1 THEN serial_number END) AS failed_drives
FROM m
GROUP BY 1
