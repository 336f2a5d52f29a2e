-- Per kind, calendar dates between the first and last report date without a row of that kind.
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM report_history),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
kinds AS (SELECT unnest(['landing', 'first_view']) AS kind),
present AS (
    SELECT DISTINCT CASE WHEN average_unique_pages_per_session IS NOT NULL THEN 'first_view' ELSE 'landing' END AS kind, event_date
    FROM report_history
)
SELECT k.kind, cal.d AS missing_date FROM kinds AS k, cal
WHERE NOT EXISTS (SELECT 1 FROM present AS p WHERE p.kind = k.kind AND p.event_date = cal.d)
