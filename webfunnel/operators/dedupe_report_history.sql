-- Each distinct report row once.
SELECT DISTINCT * FROM report_history
