-- Stored report rows that break a counting, rate, spread or threshold rule.
WITH r AS (
    SELECT *, average_unique_pages_per_session IS NOT NULL AS fv,
        CASE WHEN average_unique_pages_per_session IS NOT NULL THEN 100 ELSE 10 END AS sc
    FROM report_history
),
x AS (
    SELECT *,
        coalesce(logged_sessions > total_sessions OR progressed_sessions > total_sessions OR converted_sessions > total_sessions
            OR logged_converted_sessions > logged_sessions OR logged_converted_sessions > converted_sessions, FALSE) AS b_counts,
        (progression_rate IS DISTINCT FROM CAST((2 * sc * 100 * progressed_sessions + total_sessions) // nullif(2 * total_sessions, 0) AS DOUBLE) / sc)
        OR (conversion_rate IS DISTINCT FROM CAST((2 * sc * 100 * converted_sessions + total_sessions) // nullif(2 * total_sessions, 0) AS DOUBLE) / sc) AS b_rates,
        coalesce(min_pages_to_conversion IS NOT NULL AND avg_pages_to_conversion IS NOT NULL AND max_pages_to_conversion IS NOT NULL
            AND NOT (min_pages_to_conversion <= avg_pages_to_conversion AND avg_pages_to_conversion <= max_pages_to_conversion), FALSE) AS b_spread,
        coalesce(CASE WHEN fv THEN total_sessions < 10 ELSE total_sessions <= 20 END, FALSE) AS b_threshold
    FROM r
),
cols AS (SELECT * EXCLUDE (fv, sc, b_counts, b_rates, b_spread, b_threshold), b_counts, b_rates, b_spread, b_threshold FROM x)
SELECT * EXCLUDE (b_counts, b_rates, b_spread, b_threshold), 'counts' AS rule FROM cols WHERE b_counts
UNION ALL SELECT * EXCLUDE (b_counts, b_rates, b_spread, b_threshold), 'rates' FROM cols WHERE coalesce(b_rates, FALSE)
UNION ALL SELECT * EXCLUDE (b_counts, b_rates, b_spread, b_threshold), 'spread' FROM cols WHERE b_spread
UNION ALL SELECT * EXCLUDE (b_counts, b_rates, b_spread, b_threshold), 'threshold' FROM cols WHERE b_threshold
