WITH ${shared/corrected}
SELECT * FROM lines
