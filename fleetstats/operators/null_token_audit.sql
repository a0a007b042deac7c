-- Per raw data column: rows holding null or each missing-value token.
WITH long AS (
    SELECT 'date' AS "column", date AS token FROM drive_days
    UNION ALL
    SELECT 'serial_number' AS "column", serial_number AS token FROM drive_days
    UNION ALL
    SELECT 'model' AS "column", model AS token FROM drive_days
    UNION ALL
    SELECT 'capacity_bytes' AS "column", capacity_bytes AS token FROM drive_days
    UNION ALL
    SELECT 'failure' AS "column", failure AS token FROM drive_days
    UNION ALL
    SELECT 'smart_1_normalized' AS "column", smart_1_normalized AS token FROM drive_days
    UNION ALL
    SELECT 'smart_1_raw' AS "column", smart_1_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_5_raw' AS "column", smart_5_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_9_raw' AS "column", smart_9_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_12_raw' AS "column", smart_12_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_187_raw' AS "column", smart_187_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_188_raw' AS "column", smart_188_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_194_raw' AS "column", smart_194_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_197_raw' AS "column", smart_197_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_198_raw' AS "column", smart_198_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_241_raw' AS "column", smart_241_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_242_raw' AS "column", smart_242_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_173_raw' AS "column", smart_173_raw AS token FROM drive_days
    UNION ALL
    SELECT 'smart_231_normalized' AS "column", smart_231_normalized AS token FROM drive_days
    UNION ALL
    SELECT 'datacenter' AS "column", datacenter AS token FROM drive_days
    UNION ALL
    SELECT 'cluster_id' AS "column", cluster_id AS token FROM drive_days
    UNION ALL
    SELECT 'vault_id' AS "column", vault_id AS token FROM drive_days
    UNION ALL
    SELECT 'pod_id' AS "column", pod_id AS token FROM drive_days
    UNION ALL
    SELECT 'pod_slot_num' AS "column", pod_slot_num AS token FROM drive_days
    UNION ALL
    SELECT 'is_legacy_format' AS "column", is_legacy_format AS token FROM drive_days
)
SELECT "column", token, COUNT(*) AS rows
FROM long
WHERE token IS NULL OR token IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null')
GROUP BY 1, 2
