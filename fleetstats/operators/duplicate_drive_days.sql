-- Drive-days reported more than once, with members and distinct readings.
WITH m AS (
    SELECT *,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           (serial_number IS NOT NULL AND serial_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')) AS is_drive,
           CASE WHEN (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) = 1 THEN 1 ELSE 0 END AS failed
    FROM drive_days
)
SELECT day AS date, serial_number,
       COUNT(*) AS rows,
       COUNT(DISTINCT (path, member)) AS members,
       COUNT(DISTINCT (date, serial_number, model, capacity_bytes, failure, smart_1_normalized, smart_1_raw, smart_5_raw, smart_9_raw, smart_12_raw, smart_187_raw, smart_188_raw, smart_194_raw, smart_197_raw, smart_198_raw, smart_241_raw, smart_242_raw, smart_173_raw, smart_231_normalized, datacenter, cluster_id, vault_id, pod_id, pod_slot_num, is_legacy_format)) AS variants
FROM m
WHERE is_drive AND day IS NOT NULL
GROUP BY day, serial_number
HAVING COUNT(*) >= 2
