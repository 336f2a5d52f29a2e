-- Parameter keys per event name: rows, rows with repeats, entries, typed entries.
WITH e AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM web_events),
entries AS (SELECT rid, event_name, unnest(event_params) AS p FROM e),
per_row AS (
    SELECT rid, event_name, p.key AS key, count(*) AS n,
        count(*) FILTER (WHERE p.value.string_value IS NOT NULL) AS s,
        count(*) FILTER (WHERE p.value.int_value IS NOT NULL) AS i
    FROM entries GROUP BY rid, event_name, p.key
)
SELECT event_name, key, count(*) AS events, count(*) FILTER (WHERE n > 1) AS repeated,
    CAST(sum(n) AS BIGINT) AS entries, CAST(sum(s) AS BIGINT) AS string_values, CAST(sum(i) AS BIGINT) AS int_values
FROM per_row GROUP BY event_name, key
