-- Distinct first-view report rows summed per week, entry page, line and sub-line.
WITH r AS (SELECT DISTINCT * FROM report_history WHERE average_unique_pages_per_session IS NOT NULL)
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, entry_page, univers_affichage, sous_univers,
    count(DISTINCT event_date) AS days,
    CAST(sum(total_sessions) AS BIGINT) AS total_sessions,
    CAST(sum(progressed_sessions) AS BIGINT) AS progressed_sessions,
    CAST(sum(converted_sessions) AS BIGINT) AS converted_sessions,
    CAST((2 * 100 * 100 * (sum(converted_sessions)) + (sum(total_sessions))) // nullif(2 * (sum(total_sessions)), 0) AS DOUBLE) / 100 AS conversion_rate
FROM r GROUP BY ALL
