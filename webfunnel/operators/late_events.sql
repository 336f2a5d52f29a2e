-- Hits filed under a later date than their local (Europe/Paris) date.
WITH h AS (
    SELECT user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key,
        event_name, event_timestamp, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
        CAST(((to_timestamp(0) + to_microseconds(event_timestamp)) AT TIME ZONE 'Europe/Paris') AS DATE) AS local_date, shard
    FROM web_events
)
SELECT session_key, event_name, event_timestamp, event_date, local_date,
    CAST(date_diff('day', local_date, event_date) AS INTEGER) AS lag_days, shard
FROM h WHERE event_date > local_date
