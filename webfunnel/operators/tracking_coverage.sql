-- Share of in-scope session-days carrying a tracking hit, per date.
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
, fv AS (
    SELECT *, coalesce(univers_affichage IN ('internet', 'mobile') AND sous_univers IN ('fibre', 'terminal'), FALSE) AS scoped
    FROM hits WHERE event_name IN ('debug', 'page_view', 'purchase') AND session_key IS NOT NULL
),
per AS (
    SELECT session_key, event_date,
        count(*) FILTER (WHERE scoped) > 0 AS scoped,
        count(*) FILTER (WHERE event_name = 'debug' AND is_id_tracking = 'true' AND id_tracking IS NOT NULL) > 0 AS tracked
    FROM fv GROUP BY session_key, event_date
),
entry AS (
    SELECT session_key, event_date, page_location FROM (
        SELECT session_key, event_date, page_location,
            row_number() OVER (PARTITION BY session_key, event_date ORDER BY event_timestamp, page_location NULLS FIRST) AS rn
        FROM fv WHERE scoped
    ) WHERE rn = 1
)
SELECT p.event_date, count(*) AS scoped_sessions,
    count(*) FILTER (WHERE tracked) AS tracked_sessions,
    count(*) FILTER (WHERE tracked AND e.page_location IS NOT NULL) AS tracked_with_entry_page,
    CAST((2 * 100 * 100 * (count(*) FILTER (WHERE tracked)) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS coverage
FROM per AS p JOIN entry AS e ON p.session_key = e.session_key AND p.event_date = e.event_date
WHERE p.scoped GROUP BY p.event_date
