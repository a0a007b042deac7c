-- Brand-labelled facts after a CSV round trip.
SELECT nullif(path, '') AS path,
       nullif(member, '') AS member,
       nullif(date, '') AS date,
       nullif(serial_number, '') AS serial_number,
       nullif(model, '') AS model,
       nullif(capacity_bytes, '') AS capacity_bytes,
       nullif(failure, '') AS failure,
       nullif(smart_1_normalized, '') AS smart_1_normalized,
       nullif(smart_1_raw, '') AS smart_1_raw,
       nullif(smart_5_raw, '') AS smart_5_raw,
       nullif(smart_9_raw, '') AS smart_9_raw,
       nullif(smart_12_raw, '') AS smart_12_raw,
       nullif(smart_187_raw, '') AS smart_187_raw,
       nullif(smart_188_raw, '') AS smart_188_raw,
       nullif(smart_194_raw, '') AS smart_194_raw,
       nullif(smart_197_raw, '') AS smart_197_raw,
       nullif(smart_198_raw, '') AS smart_198_raw,
       nullif(smart_241_raw, '') AS smart_241_raw,
       nullif(smart_242_raw, '') AS smart_242_raw,
       nullif(smart_173_raw, '') AS smart_173_raw,
       nullif(smart_231_normalized, '') AS smart_231_normalized,
       nullif(datacenter, '') AS datacenter,
       nullif(cluster_id, '') AS cluster_id,
       nullif(vault_id, '') AS vault_id,
       nullif(pod_id, '') AS pod_id,
       nullif(pod_slot_num, '') AS pod_slot_num,
       nullif(is_legacy_format, '') AS is_legacy_format,
       nullif(brand, '') AS brand
FROM (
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
)
