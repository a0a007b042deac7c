-- Per stay of a drive in a pod slot: its entries' times, the drive that followed and the days between.
WITH missing AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS t
), entries AS (
    SELECT * REPLACE (trim(serial_number, ' ') AS serial_number),
           row_number() OVER (PARTITION BY datacenter, cluster_id, vault_id, pod_id, pod_slot_num
                              ORDER BY logged_at, change_id) AS place
    FROM slot_changes
    WHERE serial_number IS NOT NULL AND trim(serial_number, ' ') NOT IN (SELECT t FROM missing)
), starts AS (
    SELECT e.*, NOT EXISTS (
               SELECT 1 FROM entries p
               WHERE p.datacenter = e.datacenter AND p.cluster_id = e.cluster_id
                 AND p.vault_id = e.vault_id AND p.pod_id = e.pod_id
                 AND p.pod_slot_num = e.pod_slot_num AND p.place = e.place - 1
                 AND p.serial_number = e.serial_number) AS fresh
    FROM entries e
), ends AS (
    SELECT s.*, (SELECT min(n.place) FROM starts n
                 WHERE n.datacenter = s.datacenter AND n.cluster_id = s.cluster_id
                   AND n.vault_id = s.vault_id AND n.pod_id = s.pod_id
                   AND n.pod_slot_num = s.pod_slot_num AND n.fresh AND n.place > s.place) AS following
    FROM starts s
    WHERE s.fresh
)
SELECT f.change_id, f.datacenter, f.cluster_id, f.vault_id, f.pod_id, f.pod_slot_num,
       f.serial_number, f.logged_at AS first_logged_at, l.logged_at AS last_logged_at, l.reason,
       n.serial_number AS next_serial_number,
       CASE WHEN l.action = 'removed'
            THEN CAST(date_diff('day', l.logged_at::DATE, n.logged_at::DATE) AS INT) END AS days_empty
FROM ends f
JOIN entries l ON l.datacenter = f.datacenter AND l.cluster_id = f.cluster_id
 AND l.vault_id = f.vault_id AND l.pod_id = f.pod_id AND l.pod_slot_num = f.pod_slot_num
 AND l.place = coalesce(f.following - 1, (
        SELECT max(m.place) FROM entries m
        WHERE m.datacenter = f.datacenter AND m.cluster_id = f.cluster_id AND m.vault_id = f.vault_id
          AND m.pod_id = f.pod_id AND m.pod_slot_num = f.pod_slot_num))
LEFT JOIN entries n ON n.datacenter = f.datacenter AND n.cluster_id = f.cluster_id
 AND n.vault_id = f.vault_id AND n.pod_id = f.pod_id AND n.pod_slot_num = f.pod_slot_num
 AND n.place = f.following
