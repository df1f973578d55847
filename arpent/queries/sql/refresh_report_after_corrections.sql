WITH ${shared/corrected}, ${shared/default_rules}, ${shared/pricing}, ${shared/report}
SELECT * FROM report
