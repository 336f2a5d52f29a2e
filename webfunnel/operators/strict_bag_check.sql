-- Rows whose bags repeat the session id or the login property.
WITH c AS (
    SELECT shard, event_date, event_timestamp, event_name, user_pseudo_id,
        len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) AS sid,
        len(list_filter(user_properties, lambda p: p.key = 'user_logged')) AS lg
    FROM web_events
)
SELECT shard, event_date, event_timestamp, event_name, user_pseudo_id, 'ga_session_id' AS key, CAST(sid AS BIGINT) AS entries FROM c WHERE sid > 1
UNION ALL
SELECT shard, event_date, event_timestamp, event_name, user_pseudo_id, 'user_logged' AS key, CAST(lg AS BIGINT) AS entries FROM c WHERE lg > 1
