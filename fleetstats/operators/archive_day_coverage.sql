-- Per landed quarterly archive: calendar days covered by data members, and empty members.
WITH a AS (
    SELECT *, make_date(year, (quarter - 1) * 3 + 1, 1) AS q_start,
           CAST(make_date(year, (quarter - 1) * 3 + 1, 1) + INTERVAL 3 MONTH AS DATE) AS q_end
    FROM (SELECT path, name AS archive,
       CAST(regexp_extract(name, '^data_Q([1-4])_([0-9]{4})\.zip$', 2) AS INTEGER) AS year,
       CAST(regexp_extract(name, '^data_Q([1-4])_([0-9]{4})\.zip$', 1) AS INTEGER) AS quarter
FROM landed_archives
WHERE regexp_full_match(name, 'data_Q[1-4]_[0-9]{4}\.zip'))
),
d AS (
    SELECT path, member, CAST(try_strptime(regexp_extract(member, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2), '%Y-%m-%d') AS DATE) AS day
    FROM archive_members
    WHERE suffix(member, '.csv') AND NOT contains(regexp_extract(member, '^(.*)/[^/]*$', 1), '__MACOSX')
),
c AS (SELECT DISTINCT path, member FROM drive_days)
SELECT a.path, a.year, a.quarter,
       CAST(date_diff('day', a.q_start, a.q_end) AS INTEGER) AS calendar_days,
       (SELECT COUNT(*) FROM d WHERE d.path = a.path) AS data_members,
       CAST(date_diff('day', a.q_start, a.q_end)
            - (SELECT COUNT(DISTINCT day) FROM d
               WHERE d.path = a.path AND d.day >= a.q_start AND d.day < a.q_end) AS INTEGER)
           AS missing_days,
       (SELECT COUNT(*) FROM d WHERE d.path = a.path
           AND NOT EXISTS (SELECT 1 FROM c WHERE c.path = d.path AND c.member = d.member))
           AS empty_members
FROM a
