-- Per archive path in the ledger: latest status, entry counts, last entry time.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY logged_at DESC, entry_id DESC) AS rk
    FROM ingest_ledger
)
SELECT path,
       max(CASE WHEN rk = 1 THEN archive END) AS archive,
       max(CASE WHEN rk = 1 THEN status END) AS latest_status,
       COUNT(*) AS entries,
       COUNT(CASE WHEN status = 'done' THEN 1 END) AS done_entries,
       max(logged_at) AS last_logged_at
FROM ranked
GROUP BY path
