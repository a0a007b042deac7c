-- Each distinct data-member header: width, members using it, days spanned.
WITH d AS (
    SELECT header, CAST(try_strptime(regexp_extract(member, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2), '%Y-%m-%d') AS DATE) AS day
    FROM archive_members
    WHERE suffix(member, '.csv') AND NOT contains(regexp_extract(member, '^(.*)/[^/]*$', 1), '__MACOSX')
)
SELECT header,
       CAST(len(string_split(header, ',')) AS INTEGER) AS columns,
       COUNT(*) AS members,
       min(day) AS first_day,
       max(day) AS last_day
FROM d
GROUP BY header
