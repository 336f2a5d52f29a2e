-- Every daily shard, intraday shards excluded.
SELECT * FROM web_events WHERE regexp_full_match(shard, '[0-9]{8}')
