WITH ${shared/loaded}
SELECT ${shared/priced_columns}, reportable FROM priced
