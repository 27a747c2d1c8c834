-- The samples of the sound packets.
SELECT * EXCLUDE (entry), entry.time_ms, entry.alarm_level, entry.vals, entry.vals[1] AS v
FROM (
    SELECT * EXCLUDE (entries),
           unnest(entries) AS entry,
           (generate_subscripts(entries, 1) - 1)::INT AS pos
    FROM sound_packets
)
