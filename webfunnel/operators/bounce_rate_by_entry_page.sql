-- Share of single-page tracked sessions per date and entry page.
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
,
fv AS (
    SELECT *,
        coalesce(univers_affichage IN ('internet', 'mobile') AND sous_univers IN ('fibre', 'terminal'), FALSE) AS scoped
    FROM hits
    WHERE event_name IN ('debug', 'page_view', 'purchase') AND session_key IS NOT NULL
),
trk AS (
    SELECT session_key, event_date, id_tracking, id_tracking_page FROM (
        SELECT session_key, event_date, id_tracking, split_part(page_location, '?', 1) AS id_tracking_page,
            row_number() OVER (PARTITION BY session_key, event_date
                ORDER BY event_timestamp, id_tracking NULLS FIRST, split_part(page_location, '?', 1) NULLS FIRST) AS rn
        FROM fv
        WHERE event_name = 'debug' AND is_id_tracking = 'true' AND id_tracking IS NOT NULL
    ) WHERE rn = 1
),
entry AS (
    SELECT session_key, event_date, entry_page, univers_affichage, sous_univers, type_page, event_timestamp AS entry_time FROM (
        SELECT session_key, event_date, split_part(page_location, '?', 1) AS entry_page, univers_affichage, sous_univers, type_page, event_timestamp,
            row_number() OVER (PARTITION BY session_key, event_date
                ORDER BY event_timestamp, split_part(page_location, '?', 1) NULLS FIRST, univers_affichage NULLS FIRST,
                         sous_univers NULLS FIRST, type_page NULLS FIRST) AS rn
        FROM fv WHERE scoped
    ) WHERE rn = 1
),
intent_real AS (
    SELECT session_key, event_date, demande_intention FROM (
        SELECT session_key, event_date, demande_intention,
            row_number() OVER (PARTITION BY session_key, event_date ORDER BY event_timestamp, demande_intention) AS rn
        FROM fv WHERE demande_intention IS NOT NULL AND demande_intention <> 'nr'
    ) WHERE rn = 1
),
intent_nr AS (
    SELECT DISTINCT session_key, event_date FROM fv WHERE demande_intention = 'nr'
),
flags AS (
    SELECT session_key, event_date,
        count(*) FILTER (WHERE user_logged = 'oui') > 0 AS is_user_logged,
        count(*) FILTER (WHERE type_page LIKE '%configurateur%' OR type_page LIKE '%tunnel%') > 0 AS is_progressed,
        count(*) FILTER (WHERE event_name = 'purchase' AND transaction_id IS NOT NULL) > 0 AS is_converted,
        count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
        count(DISTINCT CASE WHEN event_name = 'page_view' THEN page_location END) AS unique_page_views,
        min(CASE WHEN event_name = 'purchase' AND transaction_id IS NOT NULL THEN event_timestamp END) AS first_purchase_time
    FROM fv WHERE scoped
    GROUP BY session_key, event_date
),
before AS (
    SELECT f.session_key, f.event_date, count(*) AS pages_before_purchase
    FROM fv AS v JOIN flags AS f
      ON v.session_key = f.session_key AND v.event_date = f.event_date
    WHERE v.scoped AND v.event_name = 'page_view' AND v.event_timestamp <= f.first_purchase_time
    GROUP BY f.session_key, f.event_date
),
sessions AS (
    SELECT t.session_key, t.event_date, en.entry_page, en.univers_affichage, en.sous_univers, en.type_page,
        t.id_tracking, t.id_tracking_page,
        CASE WHEN ir.demande_intention IS NOT NULL THEN ir.demande_intention
             WHEN nr.session_key IS NOT NULL THEN 'nr' END AS demande_intention,
        fl.is_user_logged, fl.is_progressed, fl.is_converted,
        CAST(fl.page_views AS BIGINT) AS page_views,
        CAST(fl.unique_page_views AS BIGINT) AS unique_page_views,
        CAST(coalesce(b.pages_before_purchase, 0) AS BIGINT) AS pages_before_purchase,
        en.entry_time, fl.first_purchase_time
    FROM trk AS t
    JOIN entry AS en ON t.session_key = en.session_key AND t.event_date = en.event_date
    JOIN flags AS fl ON t.session_key = fl.session_key AND t.event_date = fl.event_date
    LEFT JOIN intent_real AS ir ON t.session_key = ir.session_key AND t.event_date = ir.event_date
    LEFT JOIN intent_nr AS nr ON t.session_key = nr.session_key AND t.event_date = nr.event_date
    LEFT JOIN before AS b ON t.session_key = b.session_key AND t.event_date = b.event_date
)
, s AS (SELECT * FROM sessions WHERE entry_page IS NOT NULL)
SELECT event_date, entry_page, count(*) AS sessions,
    count(*) FILTER (WHERE page_views <= 1) AS single_page_sessions,
    CAST((2 * 100 * 100 * (count(*) FILTER (WHERE page_views <= 1)) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS bounce_rate
FROM s GROUP BY event_date, entry_page
