-- Raw rows that fail validation, with the first reason that applies.
WITH r AS (
    SELECT *,
           CASE WHEN (CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date'
                WHEN NOT (serial_number IS NOT NULL AND serial_number NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')) THEN 'no_serial'
                WHEN failure IS NULL OR failure IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')
                     OR (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) NOT IN (0, 1) THEN 'bad_failure'
           END AS reason
    FROM drive_days
)
SELECT path,
       member,
       date,
       serial_number,
       model,
       capacity_bytes,
       failure,
       smart_1_normalized,
       smart_1_raw,
       smart_5_raw,
       smart_9_raw,
       smart_12_raw,
       smart_187_raw,
       smart_188_raw,
       smart_194_raw,
       smart_197_raw,
       smart_198_raw,
       smart_241_raw,
       smart_242_raw,
       smart_173_raw,
       smart_231_normalized,
       datacenter,
       cluster_id,
       vault_id,
       pod_id,
       pod_slot_num,
       is_legacy_format,
       reason
FROM r
WHERE reason IS NOT NULL
