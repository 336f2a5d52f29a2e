-- Rows of the latest run of each report kind and date.
SELECT v.*, runs FROM (SELECT DISTINCT * FROM report_versions) v
JOIN (SELECT report_kind, event_date, max(run_at) AS latest, count(DISTINCT run_at) AS runs FROM report_versions GROUP BY ALL) l
  ON v.report_kind IS NOT DISTINCT FROM l.report_kind AND v.event_date IS NOT DISTINCT FROM l.event_date
 AND v.run_at IS NOT DISTINCT FROM l.latest
