-- Nulls in text columns replaced with the empty string.
SELECT coalesce(path, '') AS path,
       coalesce(member, '') AS member,
       coalesce(date, '') AS date,
       coalesce(serial_number, '') AS serial_number,
       coalesce(model, '') AS model,
       coalesce(capacity_bytes, '') AS capacity_bytes,
       coalesce(failure, '') AS failure,
       coalesce(smart_1_normalized, '') AS smart_1_normalized,
       coalesce(smart_1_raw, '') AS smart_1_raw,
       coalesce(smart_5_raw, '') AS smart_5_raw,
       coalesce(smart_9_raw, '') AS smart_9_raw,
       coalesce(smart_12_raw, '') AS smart_12_raw,
       coalesce(smart_187_raw, '') AS smart_187_raw,
       coalesce(smart_188_raw, '') AS smart_188_raw,
       coalesce(smart_194_raw, '') AS smart_194_raw,
       coalesce(smart_197_raw, '') AS smart_197_raw,
       coalesce(smart_198_raw, '') AS smart_198_raw,
       coalesce(smart_241_raw, '') AS smart_241_raw,
       coalesce(smart_242_raw, '') AS smart_242_raw,
       coalesce(smart_173_raw, '') AS smart_173_raw,
       coalesce(smart_231_normalized, '') AS smart_231_normalized,
       coalesce(datacenter, '') AS datacenter,
       coalesce(cluster_id, '') AS cluster_id,
       coalesce(vault_id, '') AS vault_id,
       coalesce(pod_id, '') AS pod_id,
       coalesce(pod_slot_num, '') AS pod_slot_num,
       coalesce(is_legacy_format, '') AS is_legacy_format
FROM drive_days
