-- Share of drives expected to outlast each year of age, per brand.
WITH m AS (
    SELECT CASE WHEN starts_with(model, 'CT') THEN 'Crucial'
                WHEN starts_with(model, 'DELLBOSS') THEN 'Dell BOSS'
                WHEN starts_with(model, 'HGST') THEN 'HGST'
                WHEN starts_with(model, 'Seagate') OR starts_with(model, 'ST') THEN 'Seagate'
                WHEN starts_with(model, 'TOSHIBA') THEN 'Toshiba'
                WHEN starts_with(model, 'WDC') THEN 'Western Digital'
                ELSE 'Others' END AS brand,
           CASE WHEN regexp_full_match(trim(smart_9_raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(smart_9_raw) AS DOUBLE) END AS hours,
           CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND TRY_CAST(trim(failure) AS DOUBLE) = 1 THEN 1 ELSE 0 END AS failed
    FROM drive_days
    WHERE serial_number IS NOT NULL AND model IS NOT NULL
      AND serial_number NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
               'nan', 'null')
      AND model NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
               'nan', 'null')
), counts AS (
    SELECT brand, CAST(floor(hours / 8760) AS BIGINT) AS age_years,
           COUNT(*) AS drive_days, CAST(SUM(failed) AS BIGINT) AS drive_failures
    FROM m
    WHERE hours >= 0 AND isfinite(hours)
    GROUP BY 1, 2
)
SELECT *, exp(-SUM(drive_failures / (drive_days / 365)) OVER (
           PARTITION BY brand ORDER BY age_years)) AS survival
FROM counts
