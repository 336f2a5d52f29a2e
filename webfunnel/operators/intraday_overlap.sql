-- Per intraday shard: daily shard present, rows, rows with an equal row in the daily shard.
WITH i AS (
    SELECT substr(shard, 10) AS day, * EXCLUDE (shard) FROM web_events WHERE starts_with(shard, 'intraday_')
),
d AS (
    SELECT DISTINCT shard AS day, * EXCLUDE (shard) FROM web_events WHERE regexp_full_match(shard, '[0-9]{8}')
),
m AS (
    SELECT i.day, EXISTS (
        SELECT 1 FROM d
        WHERE d.day = i.day
          AND d.event_date IS NOT DISTINCT FROM i.event_date AND d.event_timestamp IS NOT DISTINCT FROM i.event_timestamp
          AND d.event_name IS NOT DISTINCT FROM i.event_name AND d.event_params IS NOT DISTINCT FROM i.event_params
          AND d.event_bundle_sequence_id IS NOT DISTINCT FROM i.event_bundle_sequence_id
          AND d.event_server_timestamp_offset IS NOT DISTINCT FROM i.event_server_timestamp_offset
          AND d.user_id IS NOT DISTINCT FROM i.user_id AND d.user_pseudo_id IS NOT DISTINCT FROM i.user_pseudo_id
          AND d.user_properties IS NOT DISTINCT FROM i.user_properties
          AND d.user_first_touch_timestamp IS NOT DISTINCT FROM i.user_first_touch_timestamp
          AND d.device IS NOT DISTINCT FROM i.device AND d.geo IS NOT DISTINCT FROM i.geo
          AND d.traffic_source IS NOT DISTINCT FROM i.traffic_source AND d.stream_id IS NOT DISTINCT FROM i.stream_id
          AND d.platform IS NOT DISTINCT FROM i.platform AND d.ecommerce IS NOT DISTINCT FROM i.ecommerce
    ) AS hit
    FROM i
)
SELECT CAST(strptime(day, '%Y%m%d') AS DATE) AS date,
    EXISTS (SELECT 1 FROM web_events AS w WHERE w.shard = m.day) AS has_daily,
    count(*) AS intraday_rows,
    count(*) FILTER (WHERE hit) AS in_daily,
    count(*) FILTER (WHERE NOT hit) AS intraday_only
FROM m GROUP BY day
