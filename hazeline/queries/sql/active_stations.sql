SELECT * FROM stations WHERE last_seen_utc >= TIMESTAMP '2026-07-07'
