-- Sessions reaching each step of the shop per product, and what was sold.
WITH hits AS (
    SELECT *, user_pseudo_id || '|' || ga_session_id AS session FROM event_items
    WHERE regexp_full_match(shard, '[0-9]{8}') AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
      AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
), listed AS (
    SELECT session, event_name, unnest(items).item_id AS item_id FROM hits
), counts AS (
    SELECT item_id,
           count(DISTINCT session) FILTER (event_name = 'view_item') AS viewed_sessions,
           count(DISTINCT session) FILTER (event_name = 'add_to_cart') AS cart_sessions,
           count(DISTINCT session) FILTER (event_name = 'begin_checkout') AS checkout_sessions
    FROM listed WHERE item_id IS NOT NULL GROUP BY item_id
), orders AS (
    SELECT session, items FROM hits WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session, transaction_id ORDER BY event_timestamp) = 1
), lines AS (
    SELECT session, unnest(items) AS i FROM orders
), sold AS (
    SELECT i.item_id AS item_id, count(DISTINCT session) AS purchased_sessions, sum(coalesce(i.quantity, 1)) AS units,
           sum(coalesce(i.price, 0) * coalesce(i.quantity, 1)) AS revenue
    FROM lines GROUP BY i.item_id
)
SELECT item_id, viewed_sessions, cart_sessions, checkout_sessions, coalesce(purchased_sessions, 0) AS purchased_sessions,
       coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0)::DOUBLE AS revenue
FROM counts LEFT JOIN sold USING (item_id)
