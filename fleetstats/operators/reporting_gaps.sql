-- Per drive and unbroken reporting span: its days, and the days missed before the next one.
WITH missing AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS t
), seen AS (
    SELECT DISTINCT trim(serial_number, ' ') AS serial_number,
           CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day
    FROM drive_days
    WHERE trim(serial_number, ' ') NOT IN (SELECT t FROM missing)
      AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
), days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT day FROM seen)
), steps AS (
    SELECT serial_number, day, number,
           number - lag(number) OVER (PARTITION BY serial_number ORDER BY day) AS step
    FROM seen JOIN days USING (day)
), spans AS (
    SELECT *, SUM(CASE WHEN step = 1 THEN 0 ELSE 1 END) OVER (
                  PARTITION BY serial_number ORDER BY day) AS span
    FROM steps
), ranges AS (
    SELECT serial_number, min(day) AS first_date, max(day) AS last_date, COUNT(*) AS days,
           min(number) AS first_number, max(number) AS last_number
    FROM spans GROUP BY serial_number, span
)
SELECT serial_number, first_date, last_date, days,
       lead(first_number) OVER (PARTITION BY serial_number ORDER BY first_date) - last_number - 1
           AS missed_days
FROM ranges
