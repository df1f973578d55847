WITH ${shared/feed}, ${shared/report}
SELECT * FROM report
