-- Orders joined with every campaign touch of their visitor in the seven days before.
WITH hits AS (
    SELECT user_pseudo_id, event_timestamp, event_name, ecommerce,
           list_max(list_transform(list_filter(event_params, lambda p: p.key = 'univers_affichage'), lambda p: p.value.string_value)) AS line,
           list_max(list_transform(list_filter(event_params, lambda p: p.key = 'sous_univers'), lambda p: p.value.string_value)) AS subline,
           list_max(list_transform(list_filter(event_params, lambda p: p.key = 'is_id_tracking'), lambda p: p.value.string_value)) AS flag,
           list_max(list_transform(list_filter(event_params, lambda p: p.key = 'id_tracking'), lambda p: p.value.string_value)) AS code
    FROM web_events
    WHERE regexp_full_match(shard, '[0-9]{8}') AND user_pseudo_id IS NOT NULL AND event_name IN ('purchase', 'debug')
), orders AS (
    SELECT user_pseudo_id, ecommerce.transaction_id AS transaction_id, min(event_timestamp) AS order_time,
           max(ecommerce.purchase_revenue) AS revenue
    FROM hits
    WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
      AND line IN ('internet', 'mobile') AND subline IN ('fibre', 'terminal')
    GROUP BY ALL
), touches AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, code FROM hits
    WHERE event_name = 'debug' AND flag = 'true' AND code IS NOT NULL
)
SELECT o.user_pseudo_id, transaction_id, order_time, revenue, count(code) AS touches,
       arg_min(code, (event_timestamp, code)) AS first_id_tracking, arg_max(code, (event_timestamp, code)) AS last_id_tracking
FROM orders o LEFT JOIN touches t
  ON t.user_pseudo_id = o.user_pseudo_id AND t.event_timestamp BETWEEN order_time - 7 * 86400000000 AND order_time
GROUP BY o.user_pseudo_id, transaction_id, order_time, revenue
