-- Per shard data-quality counts.
WITH f AS (
    SELECT shard,
        user_pseudo_id IS NULL AS null_user,
        coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) = 0, TRUE) AS no_session_id,
        coalesce(len(event_params) = 0, TRUE) AS empty_bag,
        coalesce(len(list_transform(event_params, lambda p: p.key)) > len(list_distinct(list_transform(event_params, lambda p: p.key))), FALSE) AS repeated_key,
        coalesce(try_strptime(event_date, '%Y%m%d')::DATE > CAST(((to_timestamp(0) + to_microseconds(event_timestamp)) AT TIME ZONE 'Europe/Paris') AS DATE), FALSE) AS late
    FROM web_events
),
c AS (
    SELECT shard, count(*) AS rows,
        count(*) FILTER (WHERE null_user) AS null_user,
        count(*) FILTER (WHERE no_session_id) AS no_session_id,
        count(*) FILTER (WHERE empty_bag) AS empty_bag,
        count(*) FILTER (WHERE repeated_key) AS repeated_key,
        count(*) FILTER (WHERE late) AS late_rows
    FROM f GROUP BY shard
),
d AS (SELECT shard, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM web_events) GROUP BY shard)
SELECT c.shard, c.rows, d.distinct_rows, c.null_user, c.no_session_id, c.empty_bag, c.repeated_key, c.late_rows
FROM c JOIN d ON c.shard IS NOT DISTINCT FROM d.shard
