-- Products chosen in the sessions that view a product: the five most frequent, with ties.
WITH
listed AS (
    SELECT user_pseudo_id AS u, ga_session_id AS s, event_name, upper(trim(i.item_id, ' ')) AS product
    FROM (SELECT user_pseudo_id, ga_session_id, event_name, unnest(items) AS i FROM event_items WHERE regexp_full_match(shard, '[0-9]{8}'))
    WHERE u IS NOT NULL AND s IS NOT NULL
),
viewed AS (SELECT DISTINCT u, s, product FROM listed WHERE event_name = 'view_item' AND product <> ''),
chosen AS (SELECT DISTINCT u, s, product FROM listed WHERE event_name IN ('add_to_cart', 'begin_checkout', 'purchase') AND product <> ''),
pairs AS (
    SELECT v.product AS item_id, c.product AS recommended_item_id, count(*) AS sessions
    FROM viewed AS v JOIN chosen AS c ON v.u = c.u AND v.s = c.s AND v.product <> c.product
    GROUP BY ALL
),
totals AS (SELECT product AS item_id, count(*) AS total FROM viewed GROUP BY ALL)
SELECT item_id, recommended_item_id, CAST(rank() OVER (PARTITION BY item_id ORDER BY sessions DESC) AS INTEGER) AS rank,
       sessions, CAST((sessions * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS share
FROM pairs JOIN totals USING (item_id)
QUALIFY rank <= 5
