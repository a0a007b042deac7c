-- Every drive-day row with its brand appended.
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
       CASE WHEN starts_with(model, 'CT') THEN 'Crucial'
                WHEN starts_with(model, 'DELLBOSS') THEN 'Dell BOSS'
                WHEN starts_with(model, 'HGST') THEN 'HGST'
                WHEN starts_with(model, 'Seagate') OR starts_with(model, 'ST') THEN 'Seagate'
                WHEN starts_with(model, 'TOSHIBA') THEN 'Toshiba'
                WHEN starts_with(model, 'WDC') THEN 'Western Digital'
                ELSE 'Others' END AS brand
FROM drive_days
