-- One row per visitor over all daily shards; each order counts once.
WITH
hits AS (
    SELECT
        e.user_pseudo_id, e.user_id, e.event_timestamp, e.event_name,
        e.user_pseudo_id || '-' || CAST(list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'is_id_tracking'), lambda p: p.value.string_value)) AS is_id_tracking,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'id_tracking'), lambda p: p.value.string_value)) AS id_tracking,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'univers_affichage'), lambda p: p.value.string_value)) AS univers_affichage,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'sous_univers'), lambda p: p.value.string_value)) AS sous_univers,
        e.ecommerce.transaction_id AS transaction_id,
        e.ecommerce.purchase_revenue AS purchase_revenue
    FROM web_events AS e
    WHERE regexp_full_match(e.shard, '[0-9]{8}') AND NOT starts_with(e.user_pseudo_id, '00000')
),
signed_in AS (
    SELECT user_pseudo_id, user_id FROM hits WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp DESC, user_id DESC) = 1
),
tracked AS (
    SELECT user_pseudo_id, id_tracking FROM hits
    WHERE event_name = 'debug' AND is_id_tracking = 'true' AND id_tracking IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp DESC, id_tracking DESC) = 1
),
orders AS (
    SELECT user_pseudo_id, transaction_id, max(purchase_revenue) AS revenue FROM hits
    WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
      AND univers_affichage IN ('internet', 'mobile') AND sous_univers IN ('fibre', 'terminal')
    GROUP BY ALL
),
bought AS (SELECT user_pseudo_id, count(*) AS orders, sum(revenue) AS revenue FROM orders GROUP BY ALL),
seen AS (
    SELECT user_pseudo_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(DISTINCT session_key) AS sessions
    FROM hits GROUP BY ALL
)
SELECT user_pseudo_id, user_id, first_seen, last_seen, sessions,
       coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue, id_tracking AS last_id_tracking
FROM seen
LEFT JOIN signed_in USING (user_pseudo_id)
LEFT JOIN tracked USING (user_pseudo_id)
LEFT JOIN bought USING (user_pseudo_id)
