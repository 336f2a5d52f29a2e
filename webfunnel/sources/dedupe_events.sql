-- Each distinct export row once.
SELECT DISTINCT * FROM web_events
