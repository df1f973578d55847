WITH ${shared/loaded}, ${shared/report}
SELECT * FROM report WHERE echelle_geo <> 'nation'
