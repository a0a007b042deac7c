-- The 0/1 failure flag of each distinct failure text.
SELECT failure, CAST(CASE WHEN (CASE WHEN regexp_full_match(trim(failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(failure) AS DOUBLE) END) = 1 THEN 1 ELSE 0 END AS INTEGER) AS failed
FROM (SELECT DISTINCT failure FROM drive_days)
