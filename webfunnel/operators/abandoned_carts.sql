-- Latest cart of every customer without a purchase at that time or later.
WITH web AS (
    SELECT user_pseudo_id, user_id,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
    FROM web_events WHERE regexp_full_match(shard, '[0-9]{8}')
), owners AS (
    SELECT user_pseudo_id, ga_session_id, any_value(user_id) AS user_id FROM web
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT user_id) = 1
), hits AS (
    SELECT o.user_id, i.event_timestamp, i.event_name,
           list_sort(list_distinct(list_transform(i.items, lambda x: x.item_id))) AS item_ids
    FROM event_items i JOIN owners o USING (user_pseudo_id, ga_session_id) WHERE regexp_full_match(i.shard, '[0-9]{8}')
), carts AS (
    SELECT * FROM hits WHERE event_name IN ('add_to_cart', 'begin_checkout') AND len(item_ids) > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_name DESC, item_ids DESC) = 1
)
SELECT user_id, event_timestamp AS cart_time, event_name AS last_step, item_ids FROM carts c
WHERE NOT EXISTS (
    SELECT 1 FROM hits h WHERE h.user_id = c.user_id AND h.event_name = 'purchase' AND h.event_timestamp >= c.event_timestamp
)
