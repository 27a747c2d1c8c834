-- Bridge readings under their row keys.
SELECT concat_ws(':', md5(bridge_id)[:6], location_id, 9223372036854775807 - time_ms) AS row_key,
       polled_ms AS version_ms, alarm_level, vals, count(*) OVER same_key AS n_versions
FROM sound_samples
JOIN quality_config_load USING (location_id)
WHERE sector = 'bridge' AND data_type = 'PV' AND bridge_id IS NOT NULL
WINDOW same_key AS (PARTITION BY location_id, time_ms)
QUALIFY row_number() OVER (same_key ORDER BY polled_ms DESC, packet_id DESC, pos DESC) = 1
