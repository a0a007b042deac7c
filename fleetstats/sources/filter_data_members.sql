-- Archive entries that are drive data files.
SELECT path, member
FROM archive_members
WHERE suffix(member, '.csv') AND NOT contains(regexp_extract(member, '^(.*)/[^/]*$', 1), '__MACOSX')
