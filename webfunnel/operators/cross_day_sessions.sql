-- Sessions whose hits carry more than one date.
WITH
hits AS (
    SELECT
        e.user_pseudo_id || '-' || CAST(list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key,
        e.user_pseudo_id,
        e.shard,
        e.event_timestamp,
        CAST(strptime(e.event_date, '%Y%m%d') AS DATE) AS event_date,
        e.event_name,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'page_location'), lambda p: p.value.string_value)) AS page_location,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'type_page'), lambda p: p.value.string_value)) AS type_page,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'demande_intention'), lambda p: p.value.string_value)) AS demande_intention,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'is_id_tracking'), lambda p: p.value.string_value)) AS is_id_tracking,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'id_tracking'), lambda p: p.value.string_value)) AS id_tracking,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'univers_affichage'), lambda p: p.value.string_value)) AS univers_affichage,
        list_max(list_transform(list_filter(e.event_params, lambda p: p.key = 'sous_univers'), lambda p: p.value.string_value)) AS sous_univers,
        list_filter(e.user_properties, lambda p: p.key = 'user_logged')[1].value.string_value AS user_logged,
        e.ecommerce.transaction_id AS transaction_id,
        e.ecommerce.purchase_revenue AS purchase_revenue,
        e.device.category AS device_category
    FROM web_events AS e
    WHERE regexp_full_match(e.shard, '[0-9]{8}')
)
SELECT session_key, min(event_date) AS first_date, max(event_date) AS last_date,
    count(DISTINCT event_date) AS dates, count(*) AS hits
FROM hits WHERE session_key IS NOT NULL
GROUP BY session_key HAVING count(DISTINCT event_date) >= 2
