WITH ${shared/loaded}, ${shared/cells}
SELECT * FROM cells
