-- Parameter values that differ only by case, outer white space or Unicode composition.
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
    WHERE TRUE
)
, kv AS (
    SELECT 'univers_affichage' AS key, univers_affichage AS value FROM hits
    UNION ALL SELECT 'sous_univers', sous_univers FROM hits
    UNION ALL SELECT 'type_page', type_page FROM hits
    UNION ALL SELECT 'demande_intention', demande_intention FROM hits
    UNION ALL SELECT 'id_tracking', id_tracking FROM hits
),
v AS (
    SELECT key, value, count(*) AS hits,
        lower(nfc_normalize(regexp_replace(value, '^\s+|\s+$', '', 'g'))) AS folded
    FROM kv WHERE value IS NOT NULL GROUP BY key, value
)
SELECT key, value, folded, hits FROM v
WHERE (SELECT count(*) FROM v AS o WHERE o.key = v.key AND o.folded = v.folded) > 1
