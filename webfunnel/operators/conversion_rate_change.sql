-- Day-over-day conversion rate change per stored first-view group.
WITH r AS (SELECT DISTINCT * FROM report_history WHERE average_unique_pages_per_session IS NOT NULL),
d AS (
    SELECT entry_page, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page, demande_intention, event_date,
        CAST(sum(total_sessions) AS BIGINT) AS total_sessions,
        CAST((2 * 100 * 100 * (sum(converted_sessions)) + (sum(total_sessions))) // nullif(2 * (sum(total_sessions)), 0) AS DOUBLE) / 100 AS conversion_rate
    FROM r GROUP BY ALL
)
SELECT entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page, demande_intention,
    total_sessions, conversion_rate,
    lag(event_date) OVER w AS previous_date,
    lag(conversion_rate) OVER w AS previous_conversion_rate,
    conversion_rate - lag(conversion_rate) OVER w AS change
FROM d
WINDOW w AS (PARTITION BY entry_page, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page, demande_intention ORDER BY event_date)
