-- Landing conversion counts of the newest daily shard, without date.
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
    WHERE e.shard = (SELECT max(shard) FROM web_events WHERE regexp_full_match(shard, '[0-9]{8}'))
)
,
lh AS (
    SELECT *,
        coalesce(univers_affichage IN ('internet', 'mobile') AND sous_univers IN ('fibre', 'terminal'), FALSE) AS scoped
    FROM hits
    WHERE NOT starts_with(user_pseudo_id, '00000') AND session_key IS NOT NULL
),
entry AS (
    SELECT session_key, event_timestamp AS entry_time, event_date, entry_page FROM (
        SELECT session_key, event_timestamp, event_date, split_part(page_location, '?', 1) AS entry_page,
            row_number() OVER (PARTITION BY session_key
                ORDER BY event_timestamp, event_date NULLS FIRST, split_part(page_location, '?', 1) NULLS FIRST) AS rn
        FROM lh WHERE event_name = 'session_start'
    ) WHERE rn = 1
),
trk AS (
    SELECT session_key, id_tracking FROM (
        SELECT session_key, id_tracking,
            row_number() OVER (PARTITION BY session_key ORDER BY event_timestamp, id_tracking) AS rn
        FROM lh WHERE event_name = 'debug' AND is_id_tracking = 'true' AND id_tracking IS NOT NULL
    ) WHERE rn = 1
),
scope AS (
    SELECT session_key, univers_affichage, sous_univers FROM (
        SELECT session_key, univers_affichage, sous_univers,
            row_number() OVER (PARTITION BY session_key ORDER BY event_timestamp, univers_affichage, sous_univers) AS rn
        FROM lh WHERE scoped
    ) WHERE rn = 1
),
flags AS (
    SELECT session_key,
        count(*) FILTER (WHERE user_logged = 'oui') > 0 AS is_user_logged,
        count(*) FILTER (WHERE type_page LIKE '%configurateur%' OR type_page LIKE '%tunnel%') > 0 AS is_progressed,
        CASE WHEN count(*) FILTER (WHERE event_name = 'page_view') > 0
             THEN count(page_location) FILTER (WHERE event_name = 'page_view') END AS page_views,
        count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NOT NULL AND scoped) > 0 AS is_converted
    FROM lh GROUP BY session_key
),
sessions AS (
    SELECT en.session_key, en.entry_time, en.event_date, en.entry_page, t.id_tracking,
        s.univers_affichage, s.sous_univers, f.is_user_logged, f.is_progressed,
        CAST(f.page_views AS BIGINT) AS page_views, f.is_converted
    FROM entry AS en
    JOIN scope AS s ON en.session_key = s.session_key
    JOIN flags AS f ON en.session_key = f.session_key
    LEFT JOIN trk AS t ON en.session_key = t.session_key
),
traffic AS (
    SELECT entry_page, event_date, univers_affichage, sous_univers, id_tracking,
        count(*) AS total_sessions,
        count(*) FILTER (WHERE is_user_logged) AS logged_sessions,
        count(*) FILTER (WHERE NOT is_user_logged) AS unlogged_sessions,
        count(*) FILTER (WHERE is_progressed) AS progressed_sessions,
        CAST((2 * 100 * sum(page_views) + count(page_views)) // nullif(2 * count(page_views), 0) AS DOUBLE) / 100 AS average_pages_per_session
    FROM sessions 
    GROUP BY entry_page, event_date, univers_affichage, sous_univers, id_tracking
),
conversions AS (
    SELECT entry_page, univers_affichage, sous_univers, id_tracking,
        count(*) AS converted_sessions,
        count(*) FILTER (WHERE is_user_logged) AS logged_converted_sessions,
        count(*) FILTER (WHERE NOT is_user_logged) AS unlogged_converted_sessions,
        min(page_views) AS min_pages_to_conversion,
        max(page_views) AS max_pages_to_conversion,
        CAST((2 * 100 * sum(page_views) + count(page_views)) // nullif(2 * count(page_views), 0) AS DOUBLE) / 100 AS avg_pages_to_conversion
    FROM sessions WHERE is_converted 
    GROUP BY entry_page, univers_affichage, sous_univers, id_tracking
)
SELECT * FROM conversions
