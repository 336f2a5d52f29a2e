-- The daily shard of yesterday in UTC; empty if it is missing.
SELECT * FROM web_events
WHERE shard = strftime((now() AT TIME ZONE 'UTC')::DATE - 1, '%Y%m%d')
