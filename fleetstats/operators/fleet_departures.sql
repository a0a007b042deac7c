-- Drives silent for 30 days or more at the end of the data, with what became of them.
WITH missing AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS t
), facts AS (
    SELECT trim(serial_number, ' ') AS serial_number,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(failure) AS DOUBLE) = 1 AS failed
    FROM drive_days
), drives AS (
    SELECT serial_number, max(day) AS last_date, coalesce(bool_or(failed), false) AS failed
    FROM facts
    WHERE serial_number IS NOT NULL AND serial_number NOT IN (SELECT t FROM missing)
    GROUP BY serial_number
), log AS (
    SELECT trim(serial_number, ' ') AS serial_number, action, logged_at, reason,
           row_number() OVER (PARTITION BY trim(serial_number, ' ')
                              ORDER BY logged_at DESC, change_id DESC) AS place
    FROM slot_changes
)
SELECT d.serial_number, d.last_date,
       CASE WHEN d.failed THEN 'failed' WHEN l.serial_number IS NOT NULL THEN 'removed'
            ELSE 'silent' END AS status,
       l.logged_at AS removed_at, l.reason
FROM drives d
LEFT JOIN log l ON l.serial_number = d.serial_number AND l.place = 1 AND l.action = 'removed'
WHERE d.last_date <= (SELECT max(day) FROM facts) - 30
